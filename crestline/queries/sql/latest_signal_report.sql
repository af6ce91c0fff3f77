SELECT symbol, buyorsell, updatedat,
    company || ' - (' || symbol || ') - (' || buyorsell || ')' AS signal_label,
    CASE WHEN regexp_full_match(amount, '-?\$?[0-9]{1,15}(\.[0-9]{1,2})?')
        THEN replace(amount, '$', '')::DECIMAL(19, 2) END AS ltp
FROM (SELECT *, trim(replace(ltp_text, ',', ''), ' ') AS amount FROM signal_log)
WHERE updatedat = (SELECT max(updatedat) FROM signal_log)

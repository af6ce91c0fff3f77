SELECT symbol, quote_date, entry_date, quoted_at AS first_breach_at, ltp, yearlyhigh,
    count(*) OVER same_day AS breach_count
FROM {{quotes}}
JOIN (
    SELECT symbol, max(updatedat) AS entry_date FROM list_entries WHERE buyorsell = 'buy' GROUP BY 1
) USING (symbol)
WHERE ltp > 0 AND NOT is_near
WINDOW same_day AS (PARTITION BY symbol, quote_date)
QUALIFY row_number() OVER (same_day ORDER BY quoted_at, record_id) = 1

WITH stays AS (
    SELECT symbol, min(updatedat) AS entry_date, arg_max_null(next_date, week) AS exit_date,
        count(*) AS weeks_held, arg_min(ltp, week) AS entry_price
    FROM (
        SELECT *, week - row_number() OVER (PARTITION BY symbol ORDER BY week) AS stay
        FROM {{weekly_lists}} JOIN {{weeks}} USING (updatedat)
    )
    GROUP BY symbol, stay
)
SELECT DISTINCT t.*, s.ltp AS exit_price, s.ltp::DOUBLE / entry_price::DOUBLE - 1 AS trade_return
FROM stays t
LEFT JOIN company_snapshots s ON s.symbol = t.symbol AND s.updatedat = t.exit_date AND s.ltp > 0

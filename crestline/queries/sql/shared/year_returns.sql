-- The bars of the last twelve months with their log returns.
SELECT symbol, trade_date, as_of,
    ln(close_price::DOUBLE / lag(close_price::DOUBLE)
        OVER (PARTITION BY symbol ORDER BY trade_date)) AS log_return
FROM (SELECT *, max(trade_date) OVER () AS as_of FROM {{bars}})
WHERE trade_date > as_of - INTERVAL 12 MONTH

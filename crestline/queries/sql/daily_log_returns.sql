SELECT symbol, trade_date, lag(trade_date) OVER w AS previous_date, close_price,
    ln(close_price::DOUBLE / lag(close_price::DOUBLE) OVER w) AS log_return
FROM {{bars}}
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)

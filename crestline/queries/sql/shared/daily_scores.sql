-- Momentum, volatility and score for every row of "bars".
SELECT *, momentum / nullif(volatility, 0) AS score
FROM (
    SELECT symbol, trade_date, close, close / lag(close, 250) OVER w - 1 AS momentum,
        stddev_samp(log_return) OVER (w ROWS 249 PRECEDING) * sqrt(252) AS volatility
    FROM (
        SELECT symbol, trade_date, close_price::DOUBLE AS close,
            ln(close_price::DOUBLE / lag(close_price::DOUBLE)
                OVER (PARTITION BY symbol ORDER BY trade_date)) AS log_return
        FROM bars
    )
    WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
)

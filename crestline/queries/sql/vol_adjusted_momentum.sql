WITH volatilities AS (
    SELECT run_date, symbol, return_from_low, stddev_samp(log_return) * sqrt(252) AS volatility
    FROM (
        SELECT run_date, symbol, return_from_low, ln(close_price::DOUBLE / lag(close_price::DOUBLE)
            OVER (PARTITION BY run_date, symbol ORDER BY trade_date)) AS log_return
        FROM {{member_quotes}} JOIN {{bars}} USING (symbol)
        WHERE trade_date > run_date - INTERVAL 12 MONTH AND trade_date <= run_date
    )
    GROUP BY run_date, symbol, return_from_low
)
SELECT run_date, row_number() OVER (
        PARTITION BY run_date ORDER BY return_from_low / volatility DESC, symbol) AS list_position,
    symbol, return_from_low, volatility, return_from_low / volatility AS score
FROM volatilities
WHERE volatility > 0
QUALIFY list_position <= 30

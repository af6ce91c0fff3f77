SELECT symbol, trade_date, split_factor, close_price::DOUBLE / split_factor AS adjusted_close,
    high_price::DOUBLE / split_factor AS adjusted_high,
    low_price::DOUBLE / split_factor AS adjusted_low
FROM (
    SELECT *, coalesce(product(split_ratio) FILTER (split_ratio > 0) OVER (
        PARTITION BY symbol ORDER BY trade_date
        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1) AS split_factor
    FROM (SELECT DISTINCT * FROM daily_bars)
)

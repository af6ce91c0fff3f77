-- Each stock's last prices and 52-week range on every weekend.
WITH bars AS {{bars}},
weekends AS (
    SELECT DISTINCT trade_date + (7 - (dayofweek(trade_date) + 1) % 7)::INT AS as_of FROM bars
)
SELECT symbol, as_of, max(trade_date) AS last_trade_date, arg_max(close_price, trade_date) AS ltp,
    arg_max_null(high_price, trade_date) AS day_high, max(high_price) AS yearlyhigh,
    min(low_price) AS low52, count(*) AS bar_count
FROM weekends JOIN bars ON trade_date > as_of - 364 AND trade_date <= as_of
GROUP BY symbol, as_of

SELECT symbol, trade_date, close_price,
    max(high_price) OVER whole AS yearlyhigh, min(low_price) OVER whole AS low52,
    coalesce(high_price > max(high_price) OVER earlier, false) AS is_new_high,
    coalesce(low_price < min(low_price) OVER earlier, false) AS is_new_low
FROM (SELECT *, trade_date - DATE '1970-01-01' AS day_no FROM {{bars}})
WINDOW whole AS (PARTITION BY symbol ORDER BY day_no RANGE 363 PRECEDING),
    earlier AS (PARTITION BY symbol ORDER BY day_no RANGE BETWEEN 363 PRECEDING AND 1 PRECEDING)

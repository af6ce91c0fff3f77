WITH counted AS (SELECT *, count(*) AS copies FROM daily_bars GROUP BY ALL),
compared AS (
    SELECT c.*, p.close_price AS previous
    FROM counted c ASOF LEFT JOIN {{bars}} p ON p.symbol = c.symbol AND p.trade_date < c.trade_date
)
SELECT * FROM (
    SELECT symbol, trade_date, unnest([
        CASE WHEN copies > 1 THEN 'repeated' END,
        CASE WHEN close_price + high_price + low_price IS NULL THEN 'missing_price'
            WHEN close_price > high_price OR close_price < low_price THEN 'outside_range' END,
        CASE WHEN close_price <= 0 OR high_price <= 0 OR low_price <= 0 THEN 'not_positive' END,
        CASE WHEN close_price > 0 AND split_ratio IS NULL
            AND (close_price > 1.5 * previous OR previous > 1.5 * close_price) THEN 'jump' END
        ]) AS issue, close_price
    FROM compared
)
WHERE issue IS NOT NULL

SELECT *, CASE WHEN ltp IS NULL OR yearlyhigh IS NULL THEN 'unpriced'
    WHEN bar_close IS NULL OR bar_high IS NULL THEN 'no_bars'
    WHEN abs(ltp - bar_close) * 100 > bar_close THEN 'price_differs'
    WHEN abs(yearlyhigh - bar_high) * 100 > bar_high THEN 'high_differs'
    ELSE 'agrees' END AS verdict
FROM (
    SELECT s.symbol, updatedat, ltp, yearlyhigh,
        arg_max(close_price, trade_date) AS bar_close, max(high_price) AS bar_high
    FROM company_snapshots s
    LEFT JOIN {{bars}} b
        ON b.symbol = s.symbol AND trade_date > updatedat - 364 AND trade_date <= updatedat
    GROUP BY s.symbol, updatedat, ltp, yearlyhigh
)

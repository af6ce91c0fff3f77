-- Return, turnover and equity of each strategy and month.
WITH bars AS {{bars}},
scores AS {{monthly_scores}},
held AS (
    SELECT 'naive' AS strategy, * FROM scores WHERE naive_position <= 30
    UNION ALL SELECT 'vol_adjusted', * FROM scores WHERE adjusted_position <= 30
    UNION ALL SELECT 'universe', * FROM scores
)
SELECT h.strategy, h.rebalance_date, count(*) AS holdings, avg(h.forward_return) AS period_return,
    1 - count(p.symbol) / count(*) AS turnover,
    product(1 + avg(h.forward_return)) OVER (PARTITION BY h.strategy ORDER BY h.rebalance_date)
        AS equity
FROM held h
LEFT JOIN held p
    ON p.strategy = h.strategy AND p.symbol = h.symbol AND p.rebalance_date = h.previous_date
WHERE h.next_date IS NOT NULL
GROUP BY h.strategy, h.rebalance_date

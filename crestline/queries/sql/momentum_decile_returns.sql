WITH bars AS {{bars}}
SELECT rebalance_date, (1 + 10 * (naive_position - 1) // scored)::INT AS decile,
    count(*) AS symbol_count, avg(momentum) AS mean_momentum,
    avg(forward_return) AS mean_forward_return, count(*) FILTER (forward_return > 0) AS gainers
FROM (SELECT *, count(*) OVER (PARTITION BY rebalance_date) AS scored FROM {{monthly_scores}})
WHERE next_date IS NOT NULL
GROUP BY 1, 2

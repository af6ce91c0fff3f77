SELECT strategy, count(*) AS month_count, arg_max(equity, rebalance_date) - 1 AS total_return,
    pow(arg_max(equity, rebalance_date), 12 / count(*)) - 1 AS annual_return,
    stddev_samp(period_return) * sqrt(12) AS annual_volatility,
    max(1 - equity / peak) AS max_drawdown, avg(turnover) AS mean_turnover
FROM (
    SELECT *, greatest(1, max(equity) OVER (PARTITION BY strategy ORDER BY rebalance_date)) AS peak
    FROM {{monthly_performance}}
)
GROUP BY strategy

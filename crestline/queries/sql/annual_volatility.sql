SELECT symbol, as_of, count(log_return) AS return_count,
    stddev_samp(log_return) * sqrt(252) AS volatility
FROM {{year_returns}}
GROUP BY symbol, as_of

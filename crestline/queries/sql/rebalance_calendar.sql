WITH days AS (SELECT DISTINCT trade_date FROM {{bars}})
SELECT 'monthly' AS cadence, min(trade_date) AS run_date, max(trade_date) AS last_trading_day,
    count(*) AS trading_days
FROM days GROUP BY date_trunc('month', trade_date)
UNION ALL
SELECT 'weekly', trade_date + (7 - (dayofweek(trade_date) + 1) % 7)::INT, max(trade_date), count(*)
FROM days GROUP BY 2

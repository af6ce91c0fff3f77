-- The first trading day of each month of "bars", with its neighbours.
SELECT rebalance_date,
    lag(rebalance_date) OVER w AS previous_date, lead(rebalance_date) OVER w AS next_date
FROM (SELECT min(trade_date) AS rebalance_date FROM bars GROUP BY date_trunc('month', trade_date))
WINDOW w AS (ORDER BY rebalance_date)

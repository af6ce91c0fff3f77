-- The buys, holds and sells that lead from each month of "portfolio" to the next.
SELECT rebalance_date, symbol,
    CASE WHEN EXISTS (
        FROM portfolio o WHERE o.symbol = p.symbol AND o.rebalance_date = p.previous_date
    ) THEN 'hold' ELSE 'buy' END AS trade_action,
    list_position, score, 1 / count(*) OVER (PARTITION BY rebalance_date) AS weight
FROM portfolio p
UNION ALL
SELECT next_date, symbol, 'sell', NULL, NULL, 0
FROM portfolio p
WHERE next_date IS NOT NULL
    AND NOT EXISTS (FROM portfolio n WHERE n.symbol = p.symbol AND n.rebalance_date = p.next_date)

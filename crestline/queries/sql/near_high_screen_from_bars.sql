SELECT updatedat, symbol, ltp, yearlyhigh, diff_rank, 'buy' AS buyorsell
FROM (
    SELECT as_of AS updatedat, symbol, ltp, yearlyhigh,
        rank() OVER (PARTITION BY as_of ORDER BY yearlyhigh - ltp) AS diff_rank
    FROM {{weekend_snapshots}}
    WHERE as_of - last_trade_date <= 31 AND ltp > 20 AND ltp < 50000 AND yearlyhigh > ltp
)
WHERE (yearlyhigh - ltp) * 100 <= 5 * ltp
QUALIFY row_number() OVER (PARTITION BY updatedat ORDER BY diff_rank, symbol) <= 20

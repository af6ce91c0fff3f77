-- The top 20 now, filled from older dates.
SELECT symbol, company, ltp, yearlyhigh, updatedat, diff_rank, 'buy' AS buyorsell
FROM {{ranked}}
WHERE gap * 100 <= 5 * ltp
ORDER BY updatedat DESC, diff_rank, symbol
LIMIT 20

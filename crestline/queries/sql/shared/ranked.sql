-- Each date's eligible stocks, ranked by their gap to the high.
SELECT *, yearlyhigh - ltp AS gap,
    rank() OVER (PARTITION BY updatedat ORDER BY yearlyhigh - ltp) AS diff_rank
FROM (SELECT DISTINCT * FROM company_snapshots)
WHERE ltp > 20 AND ltp < 50000 AND yearlyhigh > ltp

WITH today AS (
    SELECT DISTINCT * FROM company_snapshots
    WHERE updatedat = (SELECT max(updatedat) FROM company_snapshots)
),
held AS (
    SELECT symbol FROM signal_log
    WHERE buyorsell = 'buy' AND updatedat = (
        SELECT max(updatedat) FROM signal_log WHERE updatedat < (SELECT max(updatedat) FROM today))
),
candidates AS (
    SELECT *, row_number() OVER (ORDER BY yearlyhigh - ltp, symbol) AS place
    FROM today WHERE ltp > 20 AND ltp < 50000 AND yearlyhigh IS NOT NULL
),
retained AS (
    SELECT symbol FROM candidates SEMI JOIN held USING (symbol)
    WHERE place <= 10 AND (yearlyhigh - ltp) * 100 < 5 * yearlyhigh
),
reasons AS (
    SELECT symbol, 'retained' AS reason FROM retained
    UNION ALL
    SELECT symbol, 'dropped' FROM held ANTI JOIN retained USING (symbol)
    UNION ALL
    SELECT symbol, 'added' FROM candidates ANTI JOIN held USING (symbol)
    QUALIFY row_number() OVER (ORDER BY place) <= 10 - (SELECT count(*) FROM retained)
)
SELECT company, symbol, ltp, if(reason = 'dropped', 'sell', 'buy') AS buyorsell,
    (SELECT max(updatedat) FROM today) AS updatedat, reason
FROM reasons LEFT JOIN today USING (symbol)

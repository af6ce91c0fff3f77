SELECT symbol, min(updatedat) AS first_date, max(updatedat) AS last_date,
    count(*) AS snapshot_count, ltp, bool_or(next_date IS NULL) AS is_ongoing
FROM (
    SELECT *, week - row_number() OVER (PARTITION BY symbol, ltp ORDER BY week) AS stretch
    FROM (SELECT DISTINCT * FROM company_snapshots) JOIN {{weeks}} USING (updatedat)
    WHERE ltp IS NOT NULL
)
GROUP BY symbol, ltp, stretch
HAVING count(*) >= 3

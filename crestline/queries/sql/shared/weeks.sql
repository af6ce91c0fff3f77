-- The snapshot dates with their neighbours.
SELECT updatedat, row_number() OVER w AS week,
    lag(updatedat) OVER w AS previous_date, lead(updatedat) OVER w AS next_date
FROM (SELECT DISTINCT updatedat FROM company_snapshots)
WINDOW w AS (ORDER BY updatedat)

WITH members AS (
    SELECT DISTINCT symbol, updatedat, coalesce(industry, 'UNKNOWN') AS sector,
        CASE WHEN ltp > 0 THEN (yearlyhigh - ltp)::DOUBLE / ltp::DOUBLE * 100 END AS gap_percent,
        ltp > 0 AND (yearlyhigh - ltp) * 100 <= 5 * ltp AS is_near
    FROM company_snapshots
)
SELECT updatedat, if(sector IS NULL, 'index', 'industry') AS breadth_level,
    coalesce(sector, 'ALL') AS industry, count(*) AS member_count,
    count(gap_percent) AS priced_count, count(*) FILTER (is_near) AS near_count,
    near_count / nullif(priced_count, 0) AS near_share, median(gap_percent) AS median_gap_percent
FROM members
GROUP BY GROUPING SETS ((updatedat, sector), (updatedat))

SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY min(updatedat)) AS spell_no,
    min(updatedat) AS joined_on, max(updatedat) AS last_seen_on,
    arg_max_null(next_date, updatedat) AS left_on, count(*) AS snapshot_count
FROM (
    SELECT *, week - row_number() OVER (PARTITION BY symbol ORDER BY week) AS spell
    FROM (SELECT DISTINCT symbol, updatedat FROM company_snapshots) JOIN {{weeks}} USING (updatedat)
)
GROUP BY symbol, spell

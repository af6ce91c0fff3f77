WITH entries AS {{replayed_entries}},
versions AS (
    SELECT *, 'buy' AS buyorsell, run_date AS valid_from FROM entries
    UNION ALL
    SELECT *, 'sell', exit_date FROM entries WHERE exit_date IS NOT NULL
)
SELECT * EXCLUDE (run_date, exit_date),
    lead(valid_from) OVER (PARTITION BY symbol ORDER BY valid_from) AS valid_to
FROM versions

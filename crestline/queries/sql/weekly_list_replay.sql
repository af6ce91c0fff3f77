SELECT * EXCLUDE (run_date, exit_date), if(exit_date IS NULL, 'buy', 'sell') AS buyorsell
FROM {{replayed_entries}}

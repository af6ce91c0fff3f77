SELECT symbol, company, ltp, yearlyhigh, updatedat, diff_rank, buyorsell, updatedat AS valid_from,
    lead(updatedat) OVER (PARTITION BY symbol ORDER BY updatedat) AS valid_to
FROM list_entries

WITH listed AS {{current_list}},
bought AS (
    FROM listed WHERE symbol NOT IN (SELECT symbol FROM list_entries WHERE buyorsell = 'buy')
)
SELECT * FROM bought
UNION ALL
SELECT symbol, company, ltp, yearlyhigh, updatedat, diff_rank,
    if(symbol IN (SELECT symbol FROM listed), buyorsell, 'sell')
FROM list_entries ANTI JOIN bought USING (symbol, updatedat)

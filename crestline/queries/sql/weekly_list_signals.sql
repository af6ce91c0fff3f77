WITH listed AS {{current_list}}
SELECT * FROM listed WHERE symbol NOT IN (SELECT symbol FROM list_entries WHERE buyorsell = 'buy')
UNION ALL
SELECT symbol, company, ltp, yearlyhigh, updatedat, diff_rank, 'sell'
FROM list_entries WHERE symbol NOT IN (SELECT symbol FROM listed)

SELECT symbol, company, ltp, yearlyhigh, updatedat, diff_rank FROM {{ranked}}

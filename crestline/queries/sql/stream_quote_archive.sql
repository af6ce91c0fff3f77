SELECT DISTINCT quote_date, symbol, quoted_at, company, ltp, yearlyhigh
FROM {{records}}
WHERE symbol IS NOT NULL AND quoted_at IS NOT NULL

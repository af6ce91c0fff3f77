SELECT symbol, company, ltp, yearlyhigh, quoted_at, record_id
FROM quote_records
WHERE symbol IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY symbol ORDER BY quoted_at DESC NULLS LAST, record_id DESC) = 1

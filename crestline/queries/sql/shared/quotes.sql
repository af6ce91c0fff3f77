-- The feed records that have a symbol, a time and both prices, in cents.
SELECT record_id, symbol, company, quoted_at, quote_date,
    ltp_cents AS ltp, high_cents AS yearlyhigh,
    (high_cents - ltp_cents) * 100 <= 5 * ltp_cents AS is_near
FROM {{records}}
WHERE symbol IS NOT NULL AND quoted_at IS NOT NULL
    AND ltp_cents IS NOT NULL AND high_cents IS NOT NULL

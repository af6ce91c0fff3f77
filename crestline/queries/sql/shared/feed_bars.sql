-- The daily bars of the quote feed.
SELECT symbol, quote_date AS trade_date,
    first(ltp_cents ORDER BY quoted_at, record_id) AS open_price,
    max(ltp_cents) AS high_price, min(ltp_cents) AS low_price,
    last(ltp_cents ORDER BY quoted_at, record_id) AS close_price, count(*) AS quote_count
FROM {{records}}
WHERE symbol IS NOT NULL AND quoted_at IS NOT NULL AND ltp > 0
GROUP BY symbol, quote_date

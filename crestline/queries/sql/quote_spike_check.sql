SELECT record_id, r.symbol, quoted_at, ltp_cents AS ltp, trade_date AS reference_date,
    close_price AS reference_close, ltp_cents::DOUBLE / close_price::DOUBLE - 1 AS price_move
FROM (FROM {{records}} WHERE quoted_at IS NOT NULL) r
ASOF JOIN {{bars}} b ON b.symbol = r.symbol AND trade_date < quote_date
WHERE abs(ltp_cents - close_price) * 5 > close_price

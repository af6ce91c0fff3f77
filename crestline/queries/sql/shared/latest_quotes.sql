-- Each symbol's latest complete quote.
FROM {{quotes}}
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY quoted_at DESC, record_id DESC) = 1

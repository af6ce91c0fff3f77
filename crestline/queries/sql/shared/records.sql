-- Each feed record once, with UTC dates and its prices also in cents.
SELECT DISTINCT *,
    make_timestamp(epoch_us(quoted_at))::DATE AS quote_date,
    make_timestamp(epoch_us(received_at))::DATE AS received_date,
    ltp::VARCHAR::DECIMAL(19, 2) AS ltp_cents,
    yearlyhigh::VARCHAR::DECIMAL(19, 2) AS high_cents
FROM quote_records

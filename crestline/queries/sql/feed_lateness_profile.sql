SELECT received_date, count(*) AS record_count, sum(copies - 1)::BIGINT AS repeated_rows,
    count(*) FILTER (quoted_at IS NULL) AS untimed_count,
    count(*) FILTER (delay > 60000000) AS late_count,
    count(*) FILTER (symbol IS NOT NULL AND quoted_at < newest) AS out_of_order_count,
    max(delay) / 1e6 AS max_delay_seconds
FROM (
    SELECT *, epoch_us(received_at) - epoch_us(quoted_at) AS delay,
        max(quoted_at) OVER (PARTITION BY symbol ORDER BY record_id) AS newest
    FROM {{records}}
    JOIN (SELECT record_id, count(*) AS copies FROM quote_records GROUP BY 1) USING (record_id)
)
GROUP BY received_date

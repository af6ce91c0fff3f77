WITH industries AS (
    SELECT symbol, arg_max_null(industry, updatedat) AS newest
    FROM company_snapshots GROUP BY symbol
)
SELECT window_start, coalesce(newest, 'UNKNOWN') AS industry, count(*) AS quote_count,
    count(*) FILTER (is_near) AS near_count, near_count / quote_count AS near_share
FROM (
    SELECT *, quoted_at - to_microseconds(epoch_us(quoted_at) % 900000000 + unnest([0, 900000000]))
        AS window_start
    FROM {{quotes}} WHERE ltp > 0
)
LEFT JOIN industries USING (symbol)
GROUP BY 1, 2

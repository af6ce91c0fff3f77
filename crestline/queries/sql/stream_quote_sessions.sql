SELECT symbol, min(quoted_at) AS first_quoted_at, max(quoted_at) AS last_quoted_at,
    count(*) AS quote_count
FROM (
    SELECT *, count(*) FILTER (silence > 1800000000)
        OVER (PARTITION BY symbol ORDER BY quoted_at) AS breaks
    FROM (
        SELECT *, epoch_us(quoted_at)
            - epoch_us(lag(quoted_at) OVER (PARTITION BY symbol ORDER BY quoted_at)) AS silence
        FROM {{records}}
        WHERE symbol IS NOT NULL AND quoted_at IS NOT NULL
    )
)
GROUP BY symbol, breaks

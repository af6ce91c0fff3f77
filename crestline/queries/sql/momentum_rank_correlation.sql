WITH bars AS {{bars}}
SELECT rebalance_date, count(*) AS symbol_count,
    CASE WHEN count(*) >= 3 AND min(past) < max(past) AND min(coming) < max(coming)
        THEN corr(past, coming) END AS rank_correlation
FROM (
    SELECT rebalance_date, (rank() OVER m + count(*) OVER m) / 2 AS past,
        (rank() OVER f + count(*) OVER f) / 2 AS coming
    FROM {{monthly_scores}}
    WHERE next_date IS NOT NULL
    WINDOW m AS (PARTITION BY rebalance_date ORDER BY momentum),
        f AS (PARTITION BY rebalance_date ORDER BY forward_return)
)
GROUP BY rebalance_date

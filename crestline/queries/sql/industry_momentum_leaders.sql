WITH bars AS {{bars}}
SELECT rebalance_date, industry, symbol,
    row_number() OVER (peers ORDER BY momentum DESC, symbol) AS list_position, momentum,
    avg(momentum) OVER peers AS industry_momentum, count(*) OVER peers AS industry_size
FROM {{scored_members}}
WHERE industry IS NOT NULL
WINDOW peers AS (PARTITION BY rebalance_date, industry)
QUALIFY list_position <= 3

WITH bars AS {{bars}},
portfolio AS (
    SELECT rebalance_date, member_date, coalesce(industry, 'UNKNOWN') AS industry
    FROM {{scored_members}}
    QUALIFY row_number() OVER (PARTITION BY rebalance_date ORDER BY momentum DESC, symbol) <= 30
),
index_weights AS (
    SELECT updatedat AS member_date, coalesce(industry, 'UNKNOWN') AS industry,
        count(*) / sum(count(*)) OVER (PARTITION BY updatedat) AS index_weight
    FROM (SELECT DISTINCT * FROM company_snapshots)
    GROUP BY 1, 2
)
SELECT *, portfolio_weight - index_weight AS active_weight
FROM (
    SELECT rebalance_date, industry, count(*) AS holdings,
        count(*) / sum(count(*)) OVER (PARTITION BY rebalance_date) AS portfolio_weight,
        index_weight
    FROM portfolio JOIN index_weights USING (member_date, industry)
    GROUP BY rebalance_date, industry, index_weight
)

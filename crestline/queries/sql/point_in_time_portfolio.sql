WITH bars AS {{bars}}
SELECT *, 1 / count(*) OVER (PARTITION BY rebalance_date) AS weight
FROM (
    SELECT rebalance_date, member_date, symbol,
        row_number() OVER (PARTITION BY rebalance_date ORDER BY momentum DESC, symbol)
            AS list_position,
        momentum
    FROM {{scored_members}}
    QUALIFY list_position <= 30
)

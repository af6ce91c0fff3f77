WITH as_stored AS (
    WITH bars AS {{bars}}
    SELECT rebalance_date, symbol, naive_position AS position_before
    FROM {{monthly_scores}} WHERE naive_position <= 30
),
as_corrected AS (
    WITH bars AS (FROM {{merged_history}} WHERE close_price > 0)
    SELECT rebalance_date, symbol, naive_position AS position_after
    FROM {{monthly_scores}} WHERE naive_position <= 30
)
SELECT * FROM as_stored FULL JOIN as_corrected USING (rebalance_date, symbol)
WHERE position_before IS DISTINCT FROM position_after

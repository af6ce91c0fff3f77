WITH bars AS {{bars}},
portfolio AS (
    SELECT * REPLACE (momentum AS score), naive_position AS list_position
    FROM {{monthly_scores}} WHERE naive_position <= 30
)
SELECT * FROM {{monthly_trades}}

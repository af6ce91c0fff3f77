WITH bars AS {{bars}},
portfolio AS (
    SELECT *, adjusted_position AS list_position
    FROM {{monthly_scores}} WHERE adjusted_position <= 30
)
SELECT * FROM {{monthly_trades}}

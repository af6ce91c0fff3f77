WITH bars AS {{bars}}
SELECT * EXCLUDE (close) FROM {{daily_scores}} WHERE momentum IS NOT NULL

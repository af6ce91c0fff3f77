WITH bars AS (FROM {{merged_history}} WHERE close_price > 0)
SELECT * EXCLUDE (close) FROM {{daily_scores}} WHERE momentum IS NOT NULL

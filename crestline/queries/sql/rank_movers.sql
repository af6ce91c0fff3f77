WITH ranked AS (FROM {{ranked}} JOIN {{weeks}} USING (updatedat)),
later AS (SELECT updatedat, symbol, diff_rank FROM ranked WHERE previous_date IS NOT NULL),
earlier AS (
    SELECT next_date AS updatedat, symbol, diff_rank AS previous_rank
    FROM ranked WHERE next_date IS NOT NULL
)
SELECT updatedat, symbol, diff_rank, previous_rank, previous_rank - diff_rank AS places_gained,
    CASE WHEN previous_rank IS NULL THEN 'entered' WHEN diff_rank IS NULL THEN 'left'
        WHEN diff_rank < previous_rank THEN 'up' WHEN diff_rank > previous_rank THEN 'down'
        ELSE 'same' END AS movement
FROM later FULL JOIN earlier USING (updatedat, symbol)

WITH lists AS (FROM {{weekly_lists}} JOIN {{weeks}} USING (updatedat)),
actions AS (
    SELECT updatedat, symbol, list_position,
        CASE WHEN list_position IS NULL THEN 'sell' WHEN was_listed THEN 'hold' ELSE 'buy' END
            AS trade_action
    FROM (SELECT updatedat, symbol, list_position FROM lists)
    FULL JOIN (
        SELECT next_date AS updatedat, symbol, true AS was_listed
        FROM lists WHERE next_date IS NOT NULL
    ) USING (updatedat, symbol)
)
SELECT DISTINCT updatedat, symbol, trade_action, list_position, ltp, yearlyhigh
FROM actions LEFT JOIN company_snapshots USING (updatedat, symbol)

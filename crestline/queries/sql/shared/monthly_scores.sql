-- The scores of "bars" on every rebalance date, with both strategies' positions.
-- DuckDB's sliding deviation differs in the last bit between identical stocks, which must tie.
SELECT *,
    row_number() OVER (same_date ORDER BY momentum DESC, symbol) AS naive_position,
    CASE WHEN score IS NOT NULL THEN row_number() OVER (
        same_date ORDER BY round(score, 12) DESC NULLS LAST, symbol) END AS adjusted_position
FROM {{current_bars}} JOIN {{daily_scores}} USING (symbol, trade_date)
WHERE momentum IS NOT NULL
WINDOW same_date AS (PARTITION BY rebalance_date)

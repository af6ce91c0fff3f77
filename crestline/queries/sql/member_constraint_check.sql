SELECT * FROM (
    SELECT line_id, run_date, symbol, unnest([
        CASE WHEN symbol IS NULL THEN 'symbol_missing' END,
        CASE WHEN lines > 1 THEN 'symbol_repeated' END,
        CASE WHEN length(symbol) > 20 THEN 'symbol_too_long' END,
        CASE WHEN length(company) > 200 THEN 'company_too_long' END,
        CASE WHEN length(industry) > 100 THEN 'industry_too_long' END]) AS violation
    FROM (
        SELECT *, count(symbol) OVER (PARTITION BY run_date, symbol) AS lines
        FROM {{members}} WHERE NOT is_malformed
    )
)
WHERE violation IS NOT NULL

WITH json_rows AS (
    SELECT 'company_snapshots' AS table_name, unnest(['symbol', 'company']) AS column_name,
        format('{{"company":{},"industry":{},"symbol":{},"ltp":{},"yearlyhigh":{},"updatedat":{}}}',
            coalesce(to_json(company), 'null'), coalesce(to_json(industry), 'null'),
            to_json(symbol), coalesce(ltp::VARCHAR, 'null'), coalesce(yearlyhigh::VARCHAR, 'null'),
            to_json(updatedat)) AS failing_row
    FROM company_snapshots
    UNION ALL
    SELECT 'list_entries',
        unnest(['symbol', 'company', 'ltp', 'yearlyhigh', 'updatedat', 'buyorsell']),
        format('{{"symbol":{},"company":{},"ltp":{},"yearlyhigh":{},"updatedat":{},'
            || '"diff_rank":{},"buyorsell":{}}}',
            to_json(symbol), coalesce(to_json(company), 'null'), coalesce(ltp::VARCHAR, 'null'),
            coalesce(yearlyhigh::VARCHAR, 'null'), to_json(updatedat),
            coalesce(diff_rank::VARCHAR, 'null'), coalesce(to_json(buyorsell), 'null'))
    FROM list_entries
)
SELECT table_name, column_name, 'not_null' AS test_name, failing_row
FROM json_rows WHERE (failing_row ->> column_name) IS NULL
UNION ALL
SELECT table_name, column_name, 'accepted_values', failing_row
FROM json_rows
WHERE column_name = 'buyorsell' AND (failing_row ->> column_name) NOT IN ('buy', 'sell')
UNION ALL
SELECT 'company_snapshots', 'symbol', 'unique',
    json_object('updatedat', updatedat, 'symbol', symbol, 'count', count(*))::VARCHAR
FROM company_snapshots GROUP BY updatedat, symbol HAVING count(*) > 1

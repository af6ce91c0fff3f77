SELECT *, failures = 0 AS passed
FROM (VALUES
    ('company_snapshots', 'symbol', 'unique', (SELECT count(*) FROM (
        SELECT 1 FROM company_snapshots GROUP BY updatedat, symbol HAVING count(symbol) > 1))),
    ('company_snapshots', 'symbol', 'not_null',
        (SELECT count(*) FROM company_snapshots WHERE symbol IS NULL)),
    ('company_snapshots', 'company', 'not_null',
        (SELECT count(*) FROM company_snapshots WHERE company IS NULL)),
    ('list_entries', 'symbol', 'not_null',
        (SELECT count(*) FROM list_entries WHERE symbol IS NULL)),
    ('list_entries', 'company', 'not_null',
        (SELECT count(*) FROM list_entries WHERE company IS NULL)),
    ('list_entries', 'ltp', 'not_null',
        (SELECT count(*) FROM list_entries WHERE ltp IS NULL)),
    ('list_entries', 'yearlyhigh', 'not_null',
        (SELECT count(*) FROM list_entries WHERE yearlyhigh IS NULL)),
    ('list_entries', 'updatedat', 'not_null',
        (SELECT count(*) FROM list_entries WHERE updatedat IS NULL)),
    ('list_entries', 'buyorsell', 'not_null',
        (SELECT count(*) FROM list_entries WHERE buyorsell IS NULL)),
    ('list_entries', 'buyorsell', 'accepted_values',
        (SELECT count(*) FROM list_entries WHERE buyorsell NOT IN ('buy', 'sell')))
) tests (table_name, column_name, test_name, failures)

WITH filled AS (
    SELECT symbol, updatedat AS valid_from, last_value(company IGNORE NULLS) OVER w AS company,
        last_value(industry IGNORE NULLS) OVER w AS industry
    FROM (SELECT DISTINCT * FROM company_snapshots)
    WINDOW w AS (PARTITION BY symbol ORDER BY updatedat)
),
changes AS (
    FROM filled
    WINDOW w AS (PARTITION BY symbol ORDER BY valid_from)
    QUALIFY row_number() OVER w = 1 OR company IS DISTINCT FROM lag(company) OVER w
        OR industry IS DISTINCT FROM lag(industry) OVER w
)
SELECT symbol, row_number() OVER v AS version_no, company, industry, valid_from,
    lead(valid_from) OVER v AS valid_to
FROM changes
WINDOW v AS (PARTITION BY symbol ORDER BY valid_from)

-- The monthly scores of "bars" for the members of the newest snapshot at the time.
SELECT s.rebalance_date, s.symbol, s.momentum, m.updatedat AS member_date, m.industry
FROM {{monthly_scores}} s
ASOF JOIN {{weeks}} w ON w.updatedat <= s.rebalance_date
JOIN (SELECT DISTINCT * FROM company_snapshots) m
    ON m.updatedat = w.updatedat AND m.symbol = s.symbol

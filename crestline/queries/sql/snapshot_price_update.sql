SELECT DISTINCT s.company, s.industry, s.symbol, coalesce(q.ltp, s.ltp) AS ltp,
    coalesce(q.yearlyhigh, s.yearlyhigh) AS yearlyhigh, s.updatedat,
    q.symbol IS NOT NULL AS was_updated
FROM company_snapshots s LEFT JOIN {{latest_quotes}} q ON q.symbol = s.symbol
WHERE s.updatedat = (SELECT max(updatedat) FROM company_snapshots)

-- Each snapshot row's return until the next date, where both prices are positive.
SELECT DISTINCT s.symbol, s.updatedat, n.ltp::DOUBLE / s.ltp::DOUBLE - 1 AS forward_return
FROM company_snapshots s
JOIN {{weeks}} w USING (updatedat)
JOIN company_snapshots n ON n.symbol = s.symbol AND n.updatedat = w.next_date
WHERE s.ltp > 0 AND n.ltp > 0

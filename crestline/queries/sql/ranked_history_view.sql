SELECT row_number() OVER (ORDER BY updatedat DESC, diff_rank, symbol) AS sort_position,
    symbol || updatedat::VARCHAR AS row_key, symbol, company, ltp, yearlyhigh,
    gap::DECIMAL(19, 2) AS gap, gap::DOUBLE / ltp::DOUBLE * 100 AS gap_percent, updatedat, diff_rank
FROM {{ranked}}

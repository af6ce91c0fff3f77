-- Prices are under 5e6 cents, so 15 decimals tell any two different fractions apart.
SELECT updatedat, symbol, gap::DOUBLE / ltp::DOUBLE * 100 AS gap_percent, diff_rank,
    rank() OVER (PARTITION BY updatedat
        ORDER BY (gap * 100)::HUGEINT * 1000000000000000 // (ltp * 100)::HUGEINT) AS relative_rank,
    gap * 100 <= 5 * ltp AS near_by_price, gap * 100 < 5 * yearlyhigh AS near_by_high
FROM {{ranked}}

SELECT row_number() OVER (ORDER BY diff_rank, symbol) AS list_position,
    symbol, company, ltp, yearlyhigh, quoted_at, diff_rank
FROM (
    SELECT *, rank() OVER (ORDER BY yearlyhigh - ltp) AS diff_rank
    FROM {{latest_quotes}}
    WHERE ltp > 20 AND ltp < 50000 AND yearlyhigh > ltp
)
WHERE is_near
QUALIFY list_position <= 20

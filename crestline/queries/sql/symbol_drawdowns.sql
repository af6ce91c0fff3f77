WITH bars AS (
    SELECT *, max(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) AS peak FROM {{bars}}
),
troughs AS (
    SELECT symbol, trade_date AS trough_date, peak, 1 - close_price::DOUBLE / peak::DOUBLE AS depth
    FROM bars WHERE close_price < peak
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY
        (close_price * 100)::HUGEINT * 10000000000000000000 // (peak * 100)::HUGEINT,
        trade_date) = 1
)
SELECT symbol, coalesce(depth, 0) AS max_drawdown,
    max(trade_date) FILTER (trade_date < trough_date AND close_price = t.peak) AS peak_date,
    trough_date,
    min(trade_date) FILTER (trade_date > trough_date AND close_price >= t.peak) AS recovery_date
FROM bars LEFT JOIN troughs t USING (symbol)
GROUP BY symbol, depth, trough_date

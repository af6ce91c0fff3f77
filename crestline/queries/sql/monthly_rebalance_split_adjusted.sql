WITH bars AS (
    SELECT b.symbol, b.trade_date,
        b.close_price::DOUBLE / coalesce(product(s.split_ratio), 1) AS close_price
    FROM {{bars}} b
    LEFT JOIN (SELECT DISTINCT * FROM daily_bars WHERE split_ratio > 0) s
        ON s.symbol = b.symbol AND s.trade_date > b.trade_date
    GROUP BY b.symbol, b.trade_date, b.close_price
),
portfolio AS (
    SELECT *, adjusted_position AS list_position
    FROM {{monthly_scores}} WHERE adjusted_position <= 30
)
SELECT * FROM {{monthly_trades}}

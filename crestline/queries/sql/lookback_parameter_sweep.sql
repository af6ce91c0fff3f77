WITH bars AS {{bars}},
momenta AS (
    SELECT symbol, trade_date, lookback, close_price::DOUBLE / lag(close_price::DOUBLE, lookback)
        OVER (PARTITION BY symbol, lookback ORDER BY trade_date) - 1 AS momentum
    FROM (SELECT *, unnest([60, 125, 250]) AS lookback FROM bars)
),
placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY lookback, rebalance_date ORDER BY momentum DESC, symbol) AS place
    FROM {{current_bars}} JOIN momenta USING (symbol, trade_date)
    WHERE momentum IS NOT NULL AND next_date IS NOT NULL
),
portfolios AS (
    SELECT lookback, portfolio_size, avg(forward_return) AS period_return
    FROM (SELECT *, unnest([10, 20, 30]) AS portfolio_size FROM placed)
    WHERE place <= portfolio_size
    GROUP BY lookback, portfolio_size, rebalance_date
)
SELECT lookback, portfolio_size, count(*) AS month_count, avg(period_return) AS mean_return,
    min(period_return) AS worst_return, product(1 + period_return) - 1 AS total_return
FROM portfolios
GROUP BY lookback, portfolio_size

WITH bars AS {{bars}},
scores AS {{monthly_scores}},
held AS (
    SELECT 'naive' AS strategy, rebalance_date, symbol FROM scores WHERE naive_position <= 30
    UNION ALL
    SELECT 'vol_adjusted', rebalance_date, symbol FROM scores WHERE adjusted_position <= 30
),
returns AS (
    SELECT symbol, trade_date,
        close_price::DOUBLE / lag(close_price::DOUBLE) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS r
    FROM bars
),
days AS (
    SELECT trade_date, coalesce(avg(r), 0) AS market, row_number() OVER (ORDER BY trade_date) AS n
    FROM returns GROUP BY trade_date
),
daily AS (
    SELECT h.*, d.market, coalesce(r, 0) AS own, avg(coalesce(r, 0)) OVER same_day AS whole,
        1 / count(*) OVER same_day AS weight
    FROM held h
    JOIN days bought ON bought.trade_date = h.rebalance_date
    JOIN days d ON d.n BETWEEN bought.n - 249 AND bought.n
    LEFT JOIN returns ON returns.symbol = h.symbol AND returns.trade_date = d.trade_date
    WINDOW same_day AS (PARTITION BY strategy, rebalance_date, d.n)
)
SELECT strategy, rebalance_date, symbol,
    covar_samp(own, market) / nullif(var_samp(market), 0) AS market_beta,
    max(weight) * covar_samp(own, whole) / nullif(var_samp(whole), 0) AS risk_share,
    stddev_samp(whole) * sqrt(252) AS portfolio_volatility,
    -list_sort(list(whole))[13] AS value_at_risk
FROM daily GROUP BY 1, 2, 3

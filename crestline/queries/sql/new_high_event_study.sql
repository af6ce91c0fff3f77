WITH marked AS (
    SELECT *, coalesce(close_price > max(close_price) OVER (
        PARTITION BY symbol ORDER BY trade_date - DATE '1970-01-01'
        RANGE BETWEEN 363 PRECEDING AND 1 PRECEDING), false) AS is_high
    FROM {{bars}}
),
returns AS (
    SELECT trade_date, horizon,
        lead(close_price, horizon) OVER w::DOUBLE / close_price::DOUBLE - 1 AS own,
        is_high AND row_number() OVER w > 250
            AND NOT bool_or(is_high) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS is_event
    FROM (SELECT *, unnest([5, 20, 60]) AS horizon FROM marked)
    WINDOW w AS (PARTITION BY symbol, horizon ORDER BY trade_date)
)
SELECT date_trunc('month', trade_date)::DATE AS event_month, horizon, count(*) AS event_count,
    count(*) FILTER (own > 0) AS gainers, avg(own) AS mean_return, median(own) AS median_return,
    avg(market) AS mean_market_return
FROM (SELECT *, avg(own) OVER (PARTITION BY trade_date, horizon) AS market FROM returns)
WHERE is_event AND own IS NOT NULL
GROUP BY 1, 2

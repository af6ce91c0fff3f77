SELECT *, (sum(advancers - decliners) OVER (ORDER BY trade_date))::BIGINT AS advance_decline_line
FROM (
    SELECT trade_date, count(*) AS symbol_count,
        count(*) FILTER (close_price > previous) AS advancers,
        count(*) FILTER (close_price < previous) AS decliners,
        count(*) FILTER (close_price > highest) AS new_highs,
        count(*) FILTER (close_price < lowest) AS new_lows
    FROM (
        SELECT *, lag(close_price) OVER (PARTITION BY symbol ORDER BY day_no) AS previous,
            max(close_price) OVER w AS highest, min(close_price) OVER w AS lowest
        FROM (SELECT *, trade_date - DATE '1970-01-01' AS day_no FROM {{bars}})
        WINDOW w AS (
            PARTITION BY symbol ORDER BY day_no RANGE BETWEEN 363 PRECEDING AND 1 PRECEDING)
    )
    GROUP BY trade_date
)

WITH bars AS {{bars}},
scores AS {{monthly_scores}},
picks AS (
    SELECT rebalance_date, symbol, 'naive' AS strategy FROM scores WHERE naive_position <= 30
    UNION ALL
    SELECT rebalance_date, symbol, 'vol_adjusted' FROM scores WHERE adjusted_position <= 30
    UNION ALL
    SELECT rebalance_date, symbol, 'near_high'
    FROM {{months}} m ASOF JOIN {{weeks}} w ON w.updatedat <= m.rebalance_date
    JOIN {{weekly_lists}} l ON l.updatedat = w.updatedat
)
SELECT rebalance_date, symbol, bool_or(strategy = 'naive') AS in_naive,
    bool_or(strategy = 'vol_adjusted') AS in_vol_adjusted,
    bool_or(strategy = 'near_high') AS in_near_high, count(*) AS votes
FROM picks
GROUP BY rebalance_date, symbol

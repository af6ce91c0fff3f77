WITH history AS {{merged_history}},
days AS (SELECT DISTINCT trade_date FROM history WHERE close_price > 0),
own AS (SELECT symbol, trade_date, close_price FROM history WHERE close_price > 0),
observed AS (
    SELECT *, 'history' AS source FROM own
    UNION ALL
    SELECT symbol, trade_date, close_price, 'feed' FROM {{feed_bars}}
    SEMI JOIN days USING (trade_date) SEMI JOIN history USING (symbol)
    ANTI JOIN own USING (symbol, trade_date)
    WHERE close_price > 0
),
sound AS (
    SELECT *, lag(close_price) OVER w AS a, lead(close_price) OVER w AS b FROM observed
    WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
    QUALIFY (2 * close_price > 3 * a AND 2 * close_price > 3 * b
        OR 3 * close_price < 2 * a AND 3 * close_price < 2 * b) IS NOT TRUE
)
SELECT symbol, d.trade_date, s.trade_date AS price_date,
    if(s.trade_date < d.trade_date, 'carried', source) AS price_source, close_price,
    close_price::DOUBLE / coalesce((
        SELECT product(split_ratio) FROM history h
        WHERE h.symbol = s.symbol AND h.trade_date > s.trade_date AND split_ratio > 0
    ), 1) AS adjusted_close
FROM sound s JOIN days d ON d.trade_date BETWEEN s.trade_date AND s.trade_date + 31
QUALIFY row_number() OVER (PARTITION BY symbol, d.trade_date ORDER BY s.trade_date DESC) = 1

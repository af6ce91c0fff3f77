-- Each symbol's current row of "bars" on every rebalance date, with its forward return.
SELECT c.* EXCLUDE (close_price),
    CASE WHEN c.next_date IS NOT NULL THEN f.close_price::DOUBLE / c.close_price::DOUBLE - 1 END
        AS forward_return
FROM (
    SELECT m.*, b.symbol, b.trade_date, b.close_price
    FROM {{months}} m JOIN bars b ON b.trade_date BETWEEN m.rebalance_date - 31 AND m.rebalance_date
    QUALIFY row_number() OVER (PARTITION BY rebalance_date, symbol ORDER BY trade_date DESC) = 1
) c
ASOF LEFT JOIN bars f ON f.symbol = c.symbol AND f.trade_date <= c.next_date

-- The price history with the last issued update of each bar applied.
WITH winners AS (
    SELECT symbol, trade_date, close_price, high_price, low_price, split_ratio
    FROM bar_updates
    QUALIFY row_number() OVER (
        PARTITION BY symbol, trade_date ORDER BY issued_at DESC, update_id DESC) = 1
)
SELECT DISTINCT *, 'kept' AS origin FROM daily_bars ANTI JOIN winners USING (symbol, trade_date)
UNION ALL BY NAME
SELECT *, 'replaced' AS origin FROM winners SEMI JOIN daily_bars USING (symbol, trade_date)
UNION ALL BY NAME
SELECT *, 'inserted' AS origin FROM winners ANTI JOIN daily_bars USING (symbol, trade_date)

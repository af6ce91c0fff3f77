-- One row per symbol and day with a usable close.
SELECT DISTINCT * FROM daily_bars WHERE close_price > 0

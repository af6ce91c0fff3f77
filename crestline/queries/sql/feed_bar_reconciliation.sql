WITH feed AS {{feed_bars}},
stored AS (
    SELECT DISTINCT * FROM daily_bars
    WHERE trade_date BETWEEN (SELECT min(trade_date) FROM feed) AND (SELECT max(trade_date) FROM feed)
)
SELECT symbol, trade_date, coalesce(quote_count, 0) AS quote_count,
    f.close_price AS feed_close, f.high_price AS feed_high, f.low_price AS feed_low,
    s.close_price AS bar_close, s.high_price AS bar_high, s.low_price AS bar_low,
    CASE WHEN s.symbol IS NULL THEN 'feed_only'
        WHEN f.symbol IS NULL THEN 'stored_only'
        WHEN (bar_close > 0 AND bar_high > 0 AND bar_low > 0) IS NOT TRUE THEN 'stored_unusable'
        WHEN abs(feed_close - bar_close) * 100 > bar_close THEN 'close_differs'
        WHEN abs(feed_high - bar_high) * 100 > bar_high THEN 'high_differs'
        WHEN abs(feed_low - bar_low) * 100 > bar_low THEN 'low_differs'
        ELSE 'agrees' END AS verdict
FROM feed f FULL JOIN stored s USING (symbol, trade_date)

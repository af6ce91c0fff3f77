WITH bars AS {{bars}},
days AS (
    SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS day_no
    FROM (SELECT DISTINCT trade_date FROM bars)
),
missing AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY symbol ORDER BY day_no) AS stretch
    FROM (SELECT symbol, min(trade_date) AS listed_on FROM bars GROUP BY symbol)
    JOIN days ON trade_date > listed_on
    ANTI JOIN bars USING (symbol, trade_date)
)
SELECT symbol, min(trade_date) AS first_missing, max(trade_date) AS last_missing,
    count(*) AS missing_days, max(day_no) = (SELECT count(*) FROM days) AS is_trailing
FROM missing
GROUP BY symbol, stretch

WITH variants AS (
    SELECT *, unnest(['absolute', 'percent']) AS gap_measure
    FROM (
        SELECT *, unnest([2, 5, 10]) AS max_gap_percent
        FROM (SELECT unnest([10, 20, 30]) AS list_size)
    )
),
picks AS (
    SELECT v.*, symbol, updatedat, week
    FROM {{ranked}} JOIN {{weeks}} USING (updatedat)
    JOIN variants v ON gap * 100 <= max_gap_percent * ltp
    QUALIFY row_number() OVER (
        PARTITION BY list_size, max_gap_percent, gap_measure, updatedat
        ORDER BY (gap * 100)::HUGEINT * 1000000000000000
            // if(gap_measure = 'percent', (ltp * 100)::HUGEINT, 1), symbol) <= list_size
),
judged AS (
    SELECT *, week - 1 IS DISTINCT FROM lag(week) OVER (
        PARTITION BY list_size, max_gap_percent, gap_measure, symbol ORDER BY week) AS is_entry
    FROM picks LEFT JOIN {{weekly_returns}} USING (symbol, updatedat)
)
SELECT list_size, max_gap_percent, gap_measure, count(symbol) AS pick_count,
    count(*) FILTER (is_entry) AS entry_count, count(forward_return) AS measured_count,
    avg(forward_return) AS mean_forward_return
FROM variants LEFT JOIN judged USING (list_size, max_gap_percent, gap_measure)
GROUP BY list_size, max_gap_percent, gap_measure

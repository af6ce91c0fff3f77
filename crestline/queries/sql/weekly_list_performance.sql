SELECT *, product(1 + list_return) OVER w AS list_equity,
    product(1 + index_return) OVER w AS index_equity
FROM (
    SELECT updatedat, count(list_position) AS list_size,
        count(forward_return) FILTER (list_position IS NOT NULL) AS measured,
        coalesce(avg(forward_return) FILTER (list_position IS NOT NULL), 0) AS list_return,
        coalesce(avg(forward_return), 0) AS index_return
    FROM (SELECT DISTINCT symbol, updatedat FROM company_snapshots)
    LEFT JOIN {{weekly_lists}} USING (symbol, updatedat)
    LEFT JOIN {{weekly_returns}} USING (symbol, updatedat)
    WHERE updatedat < (SELECT max(updatedat) FROM company_snapshots)
    GROUP BY updatedat
)
WINDOW w AS (ORDER BY updatedat)

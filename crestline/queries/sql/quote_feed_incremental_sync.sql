WITH offered AS {{records}},
days AS (SELECT received_date, max(quoted_at) AS newest FROM offered GROUP BY 1),
bookmarks AS (
    SELECT received_date,
        (SELECT max(newest) FROM days e WHERE e.received_date < d.received_date) AS bookmark_before
    FROM days d
)
SELECT received_date AS sync_date, bookmark_before,
    greatest(max(quoted_at), bookmark_before) AS bookmark_after,
    count(quoted_at) FILTER (bookmark_before IS NULL OR quoted_at > bookmark_before)
        AS records_passed,
    count(*) FILTER (quoted_at <= bookmark_before) AS records_skipped,
    count(*) FILTER (quoted_at IS NULL) AS records_untimed
FROM offered JOIN bookmarks USING (received_date)
GROUP BY received_date, bookmark_before

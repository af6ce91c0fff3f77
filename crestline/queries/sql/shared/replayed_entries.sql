-- Every entry into the weekly list when all weeks are run in order, with the date it left.
WITH weeks AS {{weeks}},
lists AS (
    SELECT w.updatedat AS run_date, w.previous_date, r.*
    FROM weeks w JOIN {{weekly_lists}} r ON r.updatedat <= w.updatedat
    QUALIFY row_number() OVER (
        PARTITION BY w.updatedat ORDER BY r.updatedat DESC, r.diff_rank, r.symbol) <= 20
),
exits AS (
    SELECT DISTINCT l.symbol, w.next_date AS exit_date
    FROM lists l JOIN weeks w ON w.updatedat = l.run_date
    WHERE NOT EXISTS (FROM lists n WHERE n.symbol = l.symbol AND n.run_date = w.next_date)
)
SELECT symbol, company, ltp, yearlyhigh, updatedat, diff_rank, run_date,
    (SELECT min(exit_date) FROM exits x WHERE x.symbol = l.symbol AND x.exit_date > l.run_date)
        AS exit_date
FROM lists l
WHERE NOT EXISTS (FROM lists p WHERE p.symbol = l.symbol AND p.run_date = l.previous_date)

-- Each date's own top 20.
SELECT *, row_number() OVER (PARTITION BY updatedat ORDER BY gap, symbol) AS list_position
FROM {{ranked}}
WHERE gap * 100 <= 5 * ltp
QUALIFY list_position <= 20

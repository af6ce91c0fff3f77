-- The last usable exchange quote of each run's members.
SELECT q.*
FROM {{payloads}} q SEMI JOIN {{members}} m USING (run_date, symbol)
WHERE error IS NULL
QUALIFY row_number() OVER (
    PARTITION BY run_date, symbol ORDER BY fetched_at DESC, quote_id DESC) = 1

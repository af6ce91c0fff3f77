-- The numbers in each exchange payload.
WITH bodies AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS body FROM exchange_quotes
),
numbers AS (
    SELECT *,
        CASE WHEN json_type(body, '$.dayHigh') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (body ->> '$.dayHigh')::DOUBLE END AS day_high,
        CASE WHEN json_type(body, '$.low52') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (body ->> '$.low52')::DOUBLE END AS low52
    FROM bodies
)
SELECT quote_id, symbol, run_date, fetched_at, day_high, low52,
    CASE WHEN low52 > 0 THEN (day_high - low52) / low52 END AS return_from_low,
    CASE WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'bad_payload'
        WHEN day_high IS NULL OR low52 IS NULL THEN 'missing_field'
        WHEN low52 <= 0 THEN 'bad_low' END AS error
FROM numbers

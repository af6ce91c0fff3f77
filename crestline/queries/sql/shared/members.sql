-- The member lines after the header, split into five CSV fields.
SELECT line_id, run_date, fields[1] AS company, fields[2] AS industry, fields[3] AS symbol,
    fields[4] AS series, fields[5] AS isin, fields IS NULL AS is_malformed
FROM (
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",\r\n]*),){5}') THEN
        list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda f: nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), ''))
        END AS fields
    FROM member_lines
    WHERE line_no > 1 AND line_text <> ''
)

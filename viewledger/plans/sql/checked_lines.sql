-- Each line of the load files once, with whether it is blank and whether it is bad.
WITH lines AS (
    SELECT DISTINCT *, try_cast(line AS JSON) AS record FROM load_lines
), fields AS (
    SELECT *, json_type(record, '/' || column_name) AS kind, record ->> ('/' || column_name) AS text
    FROM (SELECT *, unnest(json_keys(record)) AS column_name FROM lines)
), misfits AS (
    SELECT DISTINCT load_id, line_no, true AS has_misfit
    FROM fields LEFT JOIN ${stored_columns} USING (table_name, column_name)
    WHERE data_type IS NULL OR (kind <> 'NULL' AND NOT CASE data_type
        WHEN 'string' THEN kind = 'VARCHAR'
        WHEN 'double' THEN kind IN ('UBIGINT', 'BIGINT', 'DOUBLE')
        WHEN 'bigint' THEN kind IN ('UBIGINT', 'BIGINT', 'DOUBLE')
             AND try_cast(text AS DOUBLE) % 1 = 0
        WHEN 'date' THEN try_cast(text AS DATE)::VARCHAR IS NOT DISTINCT FROM text
        ELSE regexp_full_match(text, '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)')
             AND try_cast(text AS TIMESTAMPTZ) IS NOT NULL END)
)
SELECT *,
       NOT regexp_matches(coalesce(line, ''), '\S') AS is_blank,
       NOT is_blank AND (has_misfit IS NOT NULL OR (record ->> '$.video_id') IS NULL
                         OR (record ->> '$.snapshot_date') IS NULL) AS is_bad
FROM lines LEFT JOIN misfits USING (load_id, line_no)

SELECT table_name, snapshot_date, count(*) AS rows_before,
       count(*) FILTER (snapshot_date <> DATE '2025-03-16') AS rows_after
FROM ${stored_rows}
GROUP BY ALL

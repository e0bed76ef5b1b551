WITH counts AS (
    SELECT table_name, snapshot_date, count(*) AS n FROM ${stored_rows} GROUP BY ALL
), calendar AS (
    SELECT table_name,
           unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE
               AS day
    FROM counts GROUP BY table_name
)
SELECT calendar.table_name, day AS snapshot_date,
       coalesce(max(n) FILTER (counts.snapshot_date = day), 0) AS row_count,
       median(n) FILTER (counts.snapshot_date <> day) AS neighbour_median,
       CASE WHEN row_count = 0 THEN 'missing'
            WHEN row_count < neighbour_median / 2 THEN 'thin' ELSE 'ok' END AS verdict
FROM calendar
LEFT JOIN counts ON counts.table_name = calendar.table_name AND abs(counts.snapshot_date - day) <= 3
GROUP BY calendar.table_name, day

SELECT table_name, video_id, snapshot_date,
       content ->> 'traffic_source_type' AS traffic_source_type,
       count(*) AS row_count, count(DISTINCT content) AS distinct_rows
FROM ${stored_rows}
GROUP BY ALL
HAVING count(*) > 1

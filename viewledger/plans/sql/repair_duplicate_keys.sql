WITH keys AS (
    SELECT table_name, snapshot_date, video_id, content ->> 'traffic_source_type' AS source,
           count(*) AS row_count, count(DISTINCT content) AS distinct_rows,
           max((content ->> CASE table_name WHEN 'video_metadata' THEN 'duration_seconds'
                                            WHEN 'daily_video_stats' THEN 'view_count'
                                            WHEN 'daily_video_analytics' THEN 'subscribers_gained'
                                            ELSE 'views' END)::BIGINT) AS control
    FROM ${stored_rows}
    GROUP BY ALL
)
SELECT table_name, snapshot_date, sum(row_count)::BIGINT AS rows_before,
       count(*) FILTER (distinct_rows > 1) AS conflicting_keys, count(*) AS rows_after,
       coalesce(sum(control), 0)::BIGINT AS control_total
FROM keys
GROUP BY ALL

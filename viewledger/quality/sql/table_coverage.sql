-- One row for each stored table, also for an empty one.
SELECT table_name, min(snapshot_date) AS earliest_date, max(snapshot_date) AS latest_date,
       count(DISTINCT snapshot_date) AS days_with_data,
       latest_date - earliest_date + 1 AS expected_days,
       count(video_id) AS total_rows, count(DISTINCT video_id) AS distinct_videos
FROM (SELECT unnest(['video_metadata', 'daily_video_stats',
                     'daily_video_analytics', 'daily_traffic_sources']) AS table_name)
LEFT JOIN ${stored_rows} USING (table_name)
GROUP BY table_name

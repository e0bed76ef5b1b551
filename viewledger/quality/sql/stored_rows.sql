-- The rows of all four stored tables: their table, their key, and their content as JSON.
SELECT 'video_metadata' AS table_name, video_id, snapshot_date, to_json(t) AS content
FROM video_metadata t
UNION ALL
SELECT 'daily_video_stats', video_id, snapshot_date, to_json(t) FROM daily_video_stats t
UNION ALL
SELECT 'daily_video_analytics', video_id, snapshot_date, to_json(t) FROM daily_video_analytics t
UNION ALL
SELECT 'daily_traffic_sources', video_id, snapshot_date, to_json(t) FROM daily_traffic_sources t

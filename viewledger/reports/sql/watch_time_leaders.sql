SELECT title, video_type, duration_formatted,
       estimated_minutes_watched::VARCHAR::DECIMAL(38, 1)::DOUBLE AS watch_minutes,
       average_view_percentage::VARCHAR::DECIMAL(38, 1)::DOUBLE AS avg_view_pct,
       average_view_duration_seconds::VARCHAR::DECIMAL(38, 0)::DOUBLE AS avg_view_duration_sec
FROM ${latest_activity_pairs}
ORDER BY estimated_minutes_watched DESC NULLS LAST, video_id, 1, 2, 3, 4, 5, 6
LIMIT 10

SELECT table_name, snapshot_date, count(*) AS video_count
FROM ${stored_rows}
WHERE table_name IN ('video_metadata', 'daily_video_stats') AND snapshot_date >= DATE '2025-03-27'
GROUP BY ALL
ORDER BY 2 DESC, 1

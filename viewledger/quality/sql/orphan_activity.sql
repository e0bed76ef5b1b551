SELECT 'in_analytics_not_metadata' AS issue, video_id, snapshot_date,
       estimated_minutes_watched AS watch_minutes
FROM daily_video_analytics ANTI JOIN video_metadata USING (video_id, snapshot_date)
ORDER BY 3 DESC, 2, 4
LIMIT 20

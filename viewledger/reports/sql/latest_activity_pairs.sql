-- Every analytics row of the latest date with every metadata row of its video and date.
FROM (FROM daily_video_analytics QUALIFY snapshot_date = max(snapshot_date) OVER ())
JOIN video_metadata USING (video_id, snapshot_date)

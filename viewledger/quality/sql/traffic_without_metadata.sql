SELECT video_id, * EXCLUDE (video_id)
FROM daily_traffic_sources ANTI JOIN video_metadata USING (video_id, snapshot_date)

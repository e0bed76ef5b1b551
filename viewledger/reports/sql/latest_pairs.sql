-- Every metadata row of the latest snapshot with every stats row of its video and date.
FROM ${latest_metadata} JOIN daily_video_stats USING (video_id, snapshot_date)

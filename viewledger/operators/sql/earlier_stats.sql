SELECT * FROM daily_video_stats
WHERE snapshot_date = (SELECT max(snapshot_date) - 7 FROM daily_video_stats)

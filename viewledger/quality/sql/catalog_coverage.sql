SELECT * EXCLUDE (expected_days) FROM ${table_coverage}
WHERE table_name IN ('video_metadata', 'daily_video_stats')

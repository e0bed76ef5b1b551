-- Analytics with one row per video and date.
SELECT video_id, snapshot_date, max(COLUMNS(* EXCLUDE (video_id, snapshot_date)))
FROM daily_video_analytics
GROUP BY video_id, snapshot_date

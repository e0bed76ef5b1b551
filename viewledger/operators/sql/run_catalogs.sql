-- The ids that each 'ok' run lists, with the date of its reports.
SELECT DISTINCT channel_id, run_date, run_date - 3 AS activity_date, video_id
FROM ${playlist_video_ids} JOIN ${daily_runs} USING (channel_id, run_date)
WHERE is_ok

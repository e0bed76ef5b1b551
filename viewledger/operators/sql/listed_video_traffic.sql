-- The traffic rows that daily runs load.
SELECT channel_id, run_date AS snapshot_date, video_id,
       traffic_source_type, views, estimated_minutes_watched
FROM ${traffic_report_decode} JOIN ${run_catalogs} USING (channel_id, activity_date, video_id)

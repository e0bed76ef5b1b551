-- Lifetime views on each date that has a value.
SELECT video_id, snapshot_date, view_count FROM ${stats_days} WHERE view_count IS NOT NULL

-- The traffic rows that the backfill brings.
SELECT activity_date AS snapshot_date, * EXCLUDE (channel_id, activity_date, row_no)
FROM ${traffic_report_decode}
WHERE activity_date IN ${backfill_dates} AND video_id IN ${latest_video_ids}

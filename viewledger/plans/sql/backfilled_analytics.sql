-- The analytics rows that the backfill brings.
SELECT activity_date AS snapshot_date, * EXCLUDE (channel_id, activity_date, request_key, row_no)
FROM ${video_report_decode}
WHERE activity_date IN ${backfill_dates}

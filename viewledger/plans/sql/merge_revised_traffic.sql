WITH revised_keys AS (
    SELECT request_key AS video_id, data_date AS snapshot_date
    FROM ${deciding_responses}
    WHERE kind = 'traffic_report' AND outcome = 'ok' AND data_date IN ${backfill_dates}
)
SELECT *, 'stored' AS origin
FROM daily_traffic_sources ANTI JOIN revised_keys USING (video_id, snapshot_date)
UNION ALL
SELECT activity_date, video_id, traffic_source_type, views, estimated_minutes_watched, 'revised'
FROM ${traffic_report_decode}
WHERE activity_date IN ${backfill_dates}

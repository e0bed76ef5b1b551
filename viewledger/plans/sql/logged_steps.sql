-- The steps that each daily run logs, without its random run id.
WITH pages AS (
    SELECT channel_id, data_date AS snapshot_date,
           bool_and(outcome = 'ok') AS pages_ok, sum(len(entries))::BIGINT AS ids
    FROM ${deciding_responses} WHERE kind = 'playlist' GROUP BY ALL
)
SELECT channel_id, snapshot_date,
       (row_number() OVER (PARTITION BY channel_id, snapshot_date ORDER BY place))::INT AS step_no,
       step, severity, quantity
FROM ${daily_snapshot_run} JOIN pages USING (channel_id, snapshot_date),
LATERAL (VALUES
    (1, 'started', 'INFO', NULL, true),
    (2, 'ids_listed', 'INFO', ids, pages_ok),
    (3, 'details_read', 'INFO', videos_processed, run_status = 'ok'),
    (4, 'video_metadata', 'INFO', metadata_rows, run_status = 'ok'),
    (5, 'daily_video_stats', 'INFO', stats_rows, run_status = 'ok'),
    (6, 'daily_video_analytics', 'INFO', analytics_rows, run_status = 'ok'),
    (7, 'daily_traffic_sources', 'INFO', traffic_rows, run_status = 'ok'),
    (8, 'partial_errors', 'WARNING', analytics_errors, analytics_errors > 0),
    (9, 'complete', 'INFO', videos_processed, run_status = 'ok'),
    (10, 'failed', 'ERROR', NULL, run_status = 'failed')
) AS steps (place, step, severity, quantity, is_logged)
WHERE is_logged

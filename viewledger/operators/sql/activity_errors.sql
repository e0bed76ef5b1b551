SELECT r.channel_id, run.run_date AS snapshot_date,
       row_number() OVER (
           PARTITION BY r.channel_id, run.run_date ORDER BY kind DESC, request_key
       )::INT AS error_no,
       kind, request_key,
       if(kind = 'video_report', 'Analytics query failed', request_key)
           || ': ' || coalesce(error, outcome) AS message
FROM ${deciding_responses} r
JOIN ${daily_runs} run ON run.channel_id = r.channel_id AND run.run_date = r.data_date + 3
LEFT JOIN ${run_catalogs} c
       ON c.channel_id = r.channel_id AND c.run_date = run.run_date AND c.video_id = r.request_key
WHERE is_ok AND outcome <> 'ok'
  AND (kind = 'video_report' OR (kind = 'traffic_report' AND c.video_id IS NOT NULL))

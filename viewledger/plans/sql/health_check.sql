WITH days AS (
    SELECT DATE '2025-04-01' - n::INT AS check_date FROM range(6) AS t(n)
), entries AS (
    SELECT timezone('UTC', logged_at)::DATE AS day,
           concat_ws(chr(10), text_payload, json_payload.message) AS texts
    FROM ${job_entries}
)
SELECT check_date, metadata_rows, stats_rows, metadata_rows > 0 AND stats_rows > 0 AS has_snapshot,
       runs_started, runs_completed, runs_failed
FROM days,
     LATERAL (SELECT count(*) AS metadata_rows
              FROM video_metadata WHERE snapshot_date = check_date),
     LATERAL (SELECT count(*) AS stats_rows
              FROM daily_video_stats WHERE snapshot_date = check_date),
     LATERAL (SELECT count(*) FILTER (contains(texts, 'Pipeline started')) AS runs_started,
                     count(*) FILTER (contains(texts, 'Pipeline complete')) AS runs_completed,
                     count(*) FILTER (contains(texts, 'Pipeline failed')) AS runs_failed
              FROM entries WHERE day = check_date)

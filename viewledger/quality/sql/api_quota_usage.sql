SELECT channel_id, timezone('UTC', fetched_at)::DATE AS fetch_date,
       count(*) FILTER (kind IN ('playlist', 'videos')) AS catalog_units,
       100 * catalog_units / 10000 AS quota_pct,
       count(*) FILTER (kind IN ('video_report', 'traffic_report')) AS report_calls,
       count(*) FILTER (attempt > 1) AS retries,
       count(*) FILTER (status = 429) AS throttled,
       count(*) FILTER (status IS NULL OR status NOT IN (200, 429)) AS other_failures
FROM (SELECT DISTINCT * FROM api_responses)
GROUP BY channel_id, fetch_date

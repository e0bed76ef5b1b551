WITH weights AS (
    SELECT video_id, snapshot_date, sum(views) AS weight FROM daily_traffic_sources GROUP BY ALL
)
SELECT CASE WHEN duration_seconds > 1800 THEN '1801+' WHEN duration_seconds > 600 THEN '601-1800'
            WHEN duration_seconds > 180 THEN '181-600' WHEN duration_seconds > 60 THEN '61-180'
            WHEN duration_seconds > 0 THEN '1-60' ELSE 'unknown' END AS duration_band,
       count(*) AS video_days, sum(weight)::BIGINT AS total_views,
       sum(weight * average_view_percentage) / sum(weight) AS avg_view_pct,
       sum(weight * average_view_duration_seconds) / sum(weight) AS avg_view_seconds
FROM ${analytics_days}
JOIN weights USING (video_id, snapshot_date)
LEFT JOIN ${newest_metadata} USING (video_id)
WHERE weight > 0
  AND average_view_percentage IS NOT NULL AND average_view_duration_seconds IS NOT NULL
GROUP BY ALL

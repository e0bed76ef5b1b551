WITH by_source AS (
    SELECT video_id, snapshot_date, traffic_source_type AS source,
           coalesce(sum(views), 0)::BIGINT AS views
    FROM daily_traffic_sources
    GROUP BY ALL
), days AS (
    SELECT video_id, snapshot_date AS day, sum(views)::BIGINT AS day_views,
           first(source ORDER BY views DESC, source) AS top_source, max(views) AS top_source_views
    FROM by_source
    GROUP BY ALL
)
SELECT video_id, day AS snapshot_date, day_views, views_before / loaded_days AS baseline,
       top_source, top_source_views
FROM days,
     LATERAL (SELECT sum(views) AS views_before FROM by_source s
              WHERE s.video_id = days.video_id AND s.snapshot_date BETWEEN day - 7 AND day - 1),
     LATERAL (SELECT count(DISTINCT s.snapshot_date) AS loaded_days FROM by_source s
              WHERE s.snapshot_date BETWEEN day - 7 AND day - 1)
WHERE views_before > 0 AND day_views >= 20 AND day_views * loaded_days >= 3 * views_before

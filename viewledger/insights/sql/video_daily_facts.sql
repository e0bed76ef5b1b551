WITH traffic AS (
    SELECT video_id, snapshot_date, sum(views)::BIGINT AS traffic_views, count(*) AS sources
    FROM (SELECT video_id, snapshot_date, traffic_source_type, max(views) AS views
          FROM daily_traffic_sources GROUP BY ALL)
    GROUP BY ALL
)
SELECT video_id, snapshot_date, title, video_type, view_count, like_count,
       estimated_minutes_watched AS watch_minutes, subscribers_gained, subscribers_lost,
       traffic_views, coalesce(sources, 0) AS source_count
FROM ${metadata_days}
LEFT JOIN ${stats_days} USING (video_id, snapshot_date)
LEFT JOIN ${analytics_days} USING (video_id, snapshot_date)
LEFT JOIN traffic USING (video_id, snapshot_date)

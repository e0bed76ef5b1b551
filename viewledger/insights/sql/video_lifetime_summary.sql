WITH top_sources AS (
    SELECT video_id, traffic_source_type AS top_source
    FROM daily_traffic_sources
    WHERE traffic_source_type IS NOT NULL
    GROUP BY video_id, traffic_source_type
    QUALIFY row_number() OVER (
        PARTITION BY video_id ORDER BY coalesce(sum(views), 0) DESC, traffic_source_type) = 1
)
SELECT video_id, count(DISTINCT snapshot_date) AS active_days,
       coalesce(sum(estimated_minutes_watched), 0) AS watch_minutes,
       (coalesce(sum(subscribers_gained), 0) - coalesce(sum(subscribers_lost), 0))::BIGINT
           AS net_subscribers,
       coalesce(sum(shares), 0)::BIGINT AS total_shares,
       coalesce(sum(views), 0)::BIGINT AS total_views,
       top_source,
       if(total_views > 0, 1000 * net_subscribers / total_views, NULL) AS subscribers_per_1000_views
FROM (FROM daily_video_analytics
      UNION ALL BY NAME SELECT video_id, snapshot_date, views FROM daily_traffic_sources)
LEFT JOIN top_sources USING (video_id)
GROUP BY video_id, top_source

SELECT snapshot_date, traffic_source_type, count(*) AS row_count,
       coalesce(sum(views), 0)::BIGINT AS total_views,
       coalesce(sum(estimated_minutes_watched), 0) AS watch_minutes
FROM (SELECT DISTINCT * FROM daily_traffic_sources)
GROUP BY ALL

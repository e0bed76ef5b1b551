-- Going through text makes halves count by their decimal form.
SELECT snapshot_date, sum(views)::BIGINT AS total_views,
       sum(estimated_minutes_watched)::VARCHAR::DECIMAL(38, 1)::DOUBLE AS total_watch_minutes,
       (sum(estimated_minutes_watched) / nullif(total_views, 0))::VARCHAR::DECIMAL(38, 2)::DOUBLE
           AS avg_minutes_per_view
FROM daily_traffic_sources
GROUP BY snapshot_date

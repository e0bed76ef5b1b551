SELECT traffic_source_type, total_views, total_watch_minutes,
       (100 * total_views / nullif(sum(total_views) OVER (PARTITION BY snapshot_date), 0))
           ::VARCHAR::DECIMAL(38, 1)::DOUBLE AS pct_of_views
FROM ${traffic_per_day_and_source}
QUALIFY snapshot_date = max(snapshot_date) OVER ()
ORDER BY 2 DESC NULLS LAST, 1

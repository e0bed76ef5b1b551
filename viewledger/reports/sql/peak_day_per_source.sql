FROM (
    SELECT DISTINCT ON (traffic_source_type) traffic_source_type, snapshot_date AS peak_date,
           total_views AS peak_views, total_watch_minutes AS peak_watch_minutes
    FROM ${traffic_per_day_and_source}
    ORDER BY total_views DESC NULLS LAST, snapshot_date
)
ORDER BY 3 DESC NULLS LAST, 1

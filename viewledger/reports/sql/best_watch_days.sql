SELECT snapshot_date, total_watch_minutes, total_views, avg_minutes_per_view
FROM ${traffic_per_day}
ORDER BY 2 DESC NULLS LAST, 1
LIMIT 10

FROM ${traffic_per_day} ORDER BY total_views DESC NULLS LAST, snapshot_date LIMIT 10

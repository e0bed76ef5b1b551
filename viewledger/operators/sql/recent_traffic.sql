SELECT * FROM daily_traffic_sources WHERE snapshot_date >= DATE '2025-04-01' - 5

SELECT * FROM daily_traffic_sources WHERE snapshot_date NOT IN ${backfill_dates}
UNION ALL BY NAME
FROM ${backfilled_traffic}

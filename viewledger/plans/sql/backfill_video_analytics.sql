SELECT * FROM daily_video_analytics WHERE snapshot_date NOT IN ${backfill_dates}
UNION ALL BY NAME
FROM ${backfilled_analytics}

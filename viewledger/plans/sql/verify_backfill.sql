WITH editions (table_name, stage) AS (
    VALUES ('daily_video_analytics', 'before'), ('daily_video_analytics', 'after'),
           ('daily_traffic_sources', 'before'), ('daily_traffic_sources', 'after')
), held (table_name, stage, video_id, day) AS (
    SELECT 'daily_video_analytics', 'before', video_id, snapshot_date FROM daily_video_analytics
    UNION ALL
    SELECT 'daily_video_analytics', 'after', video_id, snapshot_date
    FROM ${backfill_video_analytics}
    UNION ALL
    SELECT 'daily_traffic_sources', 'before', video_id, snapshot_date FROM daily_traffic_sources
    UNION ALL
    SELECT 'daily_traffic_sources', 'after', video_id, snapshot_date
    FROM ${backfill_traffic_sources}
)
SELECT table_name, stage, min(day) AS earliest_date, max(day) AS latest_date,
       count(DISTINCT day) AS days_with_data,
       max(day) - min(day) + 1 - count(DISTINCT day) AS missing_days,
       count(day) AS total_rows, count(DISTINCT video_id) AS distinct_videos
FROM editions LEFT JOIN held USING (table_name, stage)
GROUP BY table_name, stage

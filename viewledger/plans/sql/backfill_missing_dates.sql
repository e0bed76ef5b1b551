WITH kept (table_name, snapshot_date, video_id) AS (
    SELECT 'daily_video_analytics', snapshot_date, video_id FROM daily_video_analytics
    UNION ALL SELECT 'daily_traffic_sources', snapshot_date, video_id FROM daily_traffic_sources
), landed (table_name, snapshot_date, video_id) AS (
    SELECT 'daily_video_analytics', snapshot_date, video_id FROM ${backfilled_analytics}
    UNION ALL SELECT 'daily_traffic_sources', snapshot_date, video_id FROM ${backfilled_traffic}
), held AS (
    SELECT *, 'kept' AS how FROM kept
    UNION ALL SELECT *, 'loaded' FROM landed ANTI JOIN kept USING (table_name, snapshot_date)
), wanted AS (
    SELECT unnest(['daily_video_analytics', 'daily_traffic_sources']) AS table_name, snapshot_date
    FROM ${backfill_dates}
)
SELECT table_name, snapshot_date, coalesce(how, 'empty') AS outcome,
       count(video_id) AS row_count, count(DISTINCT video_id) AS videos
FROM wanted LEFT JOIN held USING (table_name, snapshot_date)
GROUP BY ALL

WITH expectations (issue, table_name, partner) AS (
    VALUES ('in_stats_not_metadata', 'daily_video_stats', 'video_metadata'),
           ('in_metadata_not_stats', 'video_metadata', 'daily_video_stats'),
           ('in_analytics_not_metadata', 'daily_video_analytics', 'video_metadata'),
           ('in_traffic_not_metadata', 'daily_traffic_sources', 'video_metadata'),
           ('in_analytics_not_traffic', 'daily_video_analytics', 'daily_traffic_sources'),
           ('in_traffic_not_analytics', 'daily_traffic_sources', 'daily_video_analytics')
)
SELECT issue, video_id, snapshot_date, count(*) AS row_count
FROM expectations
JOIN ${stored_rows} USING (table_name)
ANTI JOIN (SELECT table_name AS partner, video_id, snapshot_date FROM ${stored_rows})
    USING (partner, video_id, snapshot_date)
GROUP BY ALL

-- The columns of the four stored tables and their types.
SELECT table_name, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
            ELSE lower(data_type) END AS data_type
FROM information_schema.columns
WHERE table_name IN (
    'video_metadata', 'daily_video_stats', 'daily_video_analytics', 'daily_traffic_sources')

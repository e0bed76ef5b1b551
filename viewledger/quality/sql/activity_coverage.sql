FROM ${table_coverage} WHERE table_name IN ('daily_video_analytics', 'daily_traffic_sources')

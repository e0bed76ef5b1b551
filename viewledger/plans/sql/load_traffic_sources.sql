SELECT * FROM daily_traffic_sources WHERE snapshot_date NOT IN ${replaced_dates}
UNION ALL BY NAME
SELECT * EXCLUDE (channel_id) FROM ${listed_video_traffic}

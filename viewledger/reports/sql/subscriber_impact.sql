SELECT title, video_type, subscribers_gained, subscribers_lost,
       subscribers_gained - subscribers_lost AS net_subscribers,
       estimated_minutes_watched::VARCHAR::DECIMAL(38, 1)::DOUBLE AS watch_minutes
FROM ${latest_activity_pairs}
ORDER BY 5 DESC NULLS LAST, video_id, 1, 2, 3, 4, 6
LIMIT 10

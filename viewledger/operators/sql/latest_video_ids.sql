SELECT DISTINCT video_id FROM ${latest_metadata}

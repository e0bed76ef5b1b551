SELECT channel_id, data_date AS activity_date, request_key AS video_id, entry_no AS row_no,
       e ->> 0 AS traffic_source_type,
       (e ->> 1)::BIGINT AS views,
       (e ->> 2)::DOUBLE AS estimated_minutes_watched
FROM ${readable_entries}
WHERE kind = 'traffic_report'

SELECT channel_id, data_date AS activity_date, request_key, entry_no AS row_no,
       e ->> 0 AS video_id,
       (e ->> 1)::DOUBLE AS estimated_minutes_watched,
       (e ->> 2)::DOUBLE AS average_view_duration_seconds,
       (e ->> 3)::DOUBLE AS average_view_percentage,
       (e ->> 4)::BIGINT AS subscribers_gained,
       (e ->> 5)::BIGINT AS subscribers_lost,
       (e ->> 6)::BIGINT AS shares
FROM ${readable_entries}
WHERE kind = 'video_report'

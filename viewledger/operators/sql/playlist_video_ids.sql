SELECT channel_id, data_date AS run_date, request_key, entry_no AS item_no,
       e ->> '$.contentDetails.videoId' AS video_id
FROM ${readable_entries}
WHERE kind = 'playlist'

SELECT snapshot_date,
       row_number() OVER (PARTITION BY snapshot_date
                          ORDER BY estimated_minutes_watched DESC NULLS LAST, video_id)::INT
           AS place,
       video_id, estimated_minutes_watched
FROM daily_video_analytics
QUALIFY place <= 200

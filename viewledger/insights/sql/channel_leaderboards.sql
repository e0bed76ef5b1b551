SELECT channel_id, run_date,
       row_number() OVER (channel ORDER BY view_count DESC, video_id)::INT AS place,
       video_id, title, view_count,
       count(*) OVER channel AS channel_videos,
       (sum(view_count) OVER channel)::BIGINT AS channel_views,
       100 * view_count / nullif(channel_views, 0) AS pct_of_channel
FROM (SELECT channel_id, run_date, video_id, max(title) AS title, max(view_count) AS view_count
      FROM ${flatten_video_items} GROUP BY ALL)
WINDOW channel AS (PARTITION BY channel_id, run_date)
QUALIFY place <= 10

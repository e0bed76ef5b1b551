SELECT snapshot_date, count(*) AS total_videos,
       count(*) FILTER (video_type = 'short') AS shorts,
       count(*) FILTER (video_type = 'full_length') AS full_length,
       sum(view_count)::BIGINT AS total_views, sum(like_count)::BIGINT AS total_likes
FROM ${latest_pairs}
GROUP BY ALL

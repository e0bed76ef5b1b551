SELECT video_id, snapshot_date,
       (snapshot_date - lag(snapshot_date) OVER video)::INT AS days_elapsed,
       view_count - lag(view_count) OVER video AS views_gained,
       like_count - lag(like_count) OVER video AS likes_gained,
       comment_count - lag(comment_count) OVER video AS comments_gained,
       views_gained / days_elapsed AS views_per_day
FROM ${stats_days}
WINDOW video AS (PARTITION BY video_id ORDER BY snapshot_date)

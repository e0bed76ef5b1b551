SELECT video_id, snapshot_date AS latest_date, view_count, like_count, comment_count,
       lead(snapshot_date) OVER newest_first AS previous_date,
       view_count - lead(view_count) OVER newest_first AS views_gained
FROM ${stats_days}
WINDOW newest_first AS (PARTITION BY video_id ORDER BY snapshot_date DESC)
QUALIFY row_number() OVER newest_first = 1

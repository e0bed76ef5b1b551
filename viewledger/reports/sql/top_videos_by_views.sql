SELECT title, video_type, duration_formatted, view_count, like_count, comment_count
FROM ${latest_pairs}
ORDER BY view_count DESC NULLS LAST, video_id, 1, 2, 3, 5, 6
LIMIT 10

SELECT * EXCLUDE (duration_formatted, comment_count) FROM ${top_videos_by_views}

SELECT video_type, video_count AS videos, avg_views, avg_likes FROM ${format_comparison}

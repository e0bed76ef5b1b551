SELECT * FROM daily_video_stats WHERE snapshot_date NOT IN ${replaced_dates}
UNION ALL
SELECT snapshot_date, video_id, view_count, like_count, comment_count, favorite_count
FROM ${listed_video_items}

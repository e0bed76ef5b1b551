SELECT tag, count(*) AS videos,
       coalesce(sum(view_count), 0)::BIGINT AS total_views,
       coalesce(sum(like_count), 0)::BIGINT AS total_likes,
       total_views / videos AS avg_views,
       first(video_id ORDER BY coalesce(view_count, 0) DESC, video_id) AS top_video_id
FROM ${latest_tags} JOIN ${stats_days} USING (video_id, snapshot_date)
GROUP BY tag

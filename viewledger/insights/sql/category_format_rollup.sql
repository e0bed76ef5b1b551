SELECT snapshot_date,
       ['category_format', 'category', 'format', 'all'][1 + grouping(category_id, video_type)]
           AS grain,
       category_id, video_type, count(*) AS videos,
       coalesce(sum(view_count), 0)::BIGINT AS total_views,
       coalesce(sum(like_count), 0)::BIGINT AS total_likes,
       coalesce(sum(comment_count), 0)::BIGINT AS total_comments,
       total_views / nullif(total_likes, 0) AS views_per_like
FROM ${described_counters}
GROUP BY snapshot_date, CUBE (category_id, video_type)

-- Going through text makes halves count by their decimal form.
SELECT video_type, count(*) AS video_count,
       avg(view_count)::VARCHAR::DECIMAL(38, 0)::DOUBLE AS avg_views,
       avg(like_count)::VARCHAR::DECIMAL(38, 0)::DOUBLE AS avg_likes,
       avg(comment_count)::VARCHAR::DECIMAL(38, 1)::DOUBLE AS avg_comments,
       (avg(view_count) / nullif(avg(like_count), 0))::VARCHAR::DECIMAL(38, 1)::DOUBLE
           AS views_per_like
FROM ${latest_pairs}
GROUP BY ALL

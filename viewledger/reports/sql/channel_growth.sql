WITH days AS (
    SELECT snapshot_date,
           sum(view_count)::BIGINT AS total_views, sum(like_count)::BIGINT AS total_likes
    FROM daily_video_stats
    GROUP BY ALL
)
SELECT day.*, day.total_views - previous.total_views AS daily_view_delta
FROM days day ASOF LEFT JOIN days previous ON day.snapshot_date > previous.snapshot_date
ORDER BY 1 DESC
LIMIT 14

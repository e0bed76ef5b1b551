WITH days AS (
    SELECT snapshot_date,
           if(snapshot_date < DATE '2025-02-24', snapshot_date, snapshot_date - 3) AS activity_date,
           sum(coalesce(subscribers_gained, 0) - coalesce(subscribers_lost, 0))::BIGINT
               AS net_subscribers,
           coalesce(sum(estimated_minutes_watched), 0) AS watch_minutes
    FROM daily_video_analytics
    GROUP BY snapshot_date
), shorts AS (
    SELECT video_id FROM video_metadata
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY video_id) AND video_type = 'short'
)
SELECT days.*, count(video_id) AS uploads,
       count(video_id) FILTER (video_id IN (FROM shorts)) AS short_uploads
FROM days LEFT JOIN ${publication_dates} ON published = activity_date
GROUP BY 1, 2, 3, 4

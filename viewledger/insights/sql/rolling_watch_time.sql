WITH days AS (SELECT DISTINCT video_id, snapshot_date AS day FROM daily_video_analytics)
SELECT video_id, day AS snapshot_date,
       coalesce(sum(estimated_minutes_watched) FILTER (a.snapshot_date = day), 0) AS minutes_1d,
       coalesce(sum(estimated_minutes_watched) FILTER (a.snapshot_date > day - 7), 0) AS minutes_7d,
       coalesce(sum(estimated_minutes_watched), 0) AS minutes_28d,
       sum(coalesce(subscribers_gained, 0) - coalesce(subscribers_lost, 0))::BIGINT
           AS net_subscribers_28d,
       count(DISTINCT a.snapshot_date) AS active_days_28d
FROM days JOIN daily_video_analytics a USING (video_id)
WHERE a.snapshot_date BETWEEN day - 27 AND day
GROUP BY video_id, day

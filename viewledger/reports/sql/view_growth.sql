SELECT title, video_type, latest.view_count AS current_views,
       coalesce(earlier.view_count, 0) AS views_7d_ago,
       current_views - views_7d_ago AS views_gained
FROM (FROM daily_video_stats QUALIFY snapshot_date = max(snapshot_date) OVER ()) latest
JOIN video_metadata USING (video_id, snapshot_date)
LEFT JOIN ${earlier_stats} earlier USING (video_id)
ORDER BY 5 DESC NULLS LAST, video_id, 1, 2, 3, 4
LIMIT 10

SELECT snapshot_date,
       nullif(count(watched), 0) AS analytics_rows,
       nullif(count(DISTINCT watched), 0) AS analytics_videos,
       nullif(count(reached), 0) AS traffic_rows,
       nullif(count(DISTINCT reached), 0) AS traffic_videos
FROM (SELECT snapshot_date, video_id AS watched FROM daily_video_analytics
      UNION ALL BY NAME SELECT snapshot_date, video_id AS reached FROM daily_traffic_sources)
GROUP BY 1
ORDER BY 1

SELECT snapshot_date,
       sum(subscribers_gained)::BIGINT AS total_gained, sum(subscribers_lost)::BIGINT AS total_lost,
       total_gained - total_lost AS net_subscribers
FROM daily_video_analytics
GROUP BY 1
ORDER BY 4 DESC NULLS LAST, 1
LIMIT 10

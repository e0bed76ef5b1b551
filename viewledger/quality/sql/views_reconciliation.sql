WITH reported AS (
    SELECT video_id, snapshot_date - 3 AS snapshot_date, sum(views) AS views
    FROM daily_traffic_sources
    GROUP BY 1, 2
), compared AS (
    SELECT video_id, gain, coalesce(views, 0) AS views
    FROM ${one_day_gains} LEFT JOIN reported USING (video_id, snapshot_date)
    WHERE snapshot_date IN (SELECT snapshot_date FROM reported)
)
SELECT video_id, count(*) AS days_compared, count(*) FILTER (gain <> views) AS days_differing,
       sum(gain)::BIGINT AS counter_views, sum(views)::BIGINT AS traffic_views,
       sum(abs(gain - views))::BIGINT AS absolute_gap
FROM compared
GROUP BY ALL

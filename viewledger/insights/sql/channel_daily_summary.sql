WITH owners AS (
    SELECT DISTINCT channel_id, unnest(video_ids) AS video_id FROM channel_playlists
), counted AS (
    SELECT [channel_id] AS channel, snapshot_date,
           count(*) AS videos, sum(view_count) AS views, sum(like_count) AS likes
    FROM ${stats_days} LEFT JOIN owners USING (video_id) GROUP BY ALL
), watched AS (
    SELECT [channel_id] AS channel, snapshot_date, sum(estimated_minutes_watched) AS minutes,
           sum(subscribers_gained) AS gained, sum(subscribers_lost) AS lost
    FROM ${analytics_days} LEFT JOIN owners USING (video_id) GROUP BY ALL
), per_source AS (
    SELECT [channel_id] AS channel, snapshot_date, source, coalesce(sum(views), 0) AS views
    FROM (
        SELECT video_id, snapshot_date, traffic_source_type AS source, max(views) AS views
        FROM daily_traffic_sources GROUP BY ALL
    ) LEFT JOIN owners USING (video_id)
    GROUP BY ALL
), found AS (
    SELECT channel, snapshot_date, sum(views) AS traffic,
           first(source ORDER BY views DESC, source) FILTER (source IS NOT NULL) AS top_source
    FROM per_source GROUP BY ALL
)
-- Channels are wrapped in lists, which are equal also when they hold a null.
SELECT channel[1] AS channel_id, snapshot_date,
       coalesce(videos, 0) AS videos,
       coalesce(views, 0)::BIGINT AS total_views,
       coalesce(likes, 0)::BIGINT AS total_likes,
       coalesce(minutes, 0) AS watch_minutes,
       (coalesce(gained, 0) - coalesce(lost, 0))::BIGINT AS net_subscribers,
       coalesce(traffic, 0)::BIGINT AS traffic_views,
       top_source
FROM counted
FULL JOIN watched USING (channel, snapshot_date)
FULL JOIN found USING (channel, snapshot_date)

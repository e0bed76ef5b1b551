WITH mix AS (
    SELECT date_trunc('week', t.snapshot_date)::DATE AS week_start,
           coalesce(video_type, 'unknown') AS video_type, traffic_source_type,
           coalesce(sum(views), 0)::BIGINT AS total_views,
           coalesce(sum(estimated_minutes_watched), 0) AS watch_minutes
    FROM daily_traffic_sources t LEFT JOIN ${newest_metadata} USING (video_id)
    GROUP BY 1, 2, 3
)
SELECT *, watch_minutes / nullif(total_views, 0) AS minutes_per_view,
       100 * total_views / nullif(sum(total_views) OVER (PARTITION BY week_start, video_type), 0)
           AS pct_of_views
FROM mix

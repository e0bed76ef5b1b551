WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY snapshot_date ORDER BY view_count DESC) AS place
    FROM ${observed_views}
)
SELECT latest.video_id, latest.view_count, latest.place AS view_rank,
       earlier.place AS rank_7d_ago, earlier.place - latest.place AS places_gained
FROM ranked latest
LEFT JOIN ranked earlier
       ON earlier.video_id = latest.video_id AND earlier.snapshot_date = latest.snapshot_date - 7
WHERE latest.snapshot_date = (SELECT max(snapshot_date) FROM daily_video_stats)

WITH observed AS ${observed_views},
calendar AS (
    SELECT video_id,
           unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE
               AS day
    FROM observed GROUP BY video_id
)
SELECT c.video_id, day AS snapshot_date, a.snapshot_date = day AS is_observed,
       a.view_count AS carried_views,
       a.view_count + (b.view_count - a.view_count) * (day - a.snapshot_date)
           / greatest(b.snapshot_date - a.snapshot_date, 1) AS estimated_views
FROM calendar c
ASOF JOIN observed a ON a.video_id = c.video_id AND a.snapshot_date <= day
ASOF JOIN observed b ON b.video_id = c.video_id AND b.snapshot_date >= day

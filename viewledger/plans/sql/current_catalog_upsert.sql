SELECT video_id, title, published_at, duration_seconds, video_type, tags, category_id,
       min(snapshot_date) OVER (PARTITION BY video_id) AS first_seen,
       snapshot_date AS last_seen,
       snapshot_date = max(snapshot_date) OVER () AS is_listed
FROM ${metadata_days}
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY video_id)

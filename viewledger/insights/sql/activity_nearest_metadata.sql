WITH dated AS (
    SELECT video_id, snapshot_date, estimated_minutes_watched AS watch_minutes,
           (SELECT coalesce(max(m.snapshot_date) FILTER (m.snapshot_date <= a.snapshot_date),
                            min(m.snapshot_date))
            FROM video_metadata m WHERE m.video_id = a.video_id) AS metadata_date
    FROM daily_video_analytics a
)
SELECT dated.*,
       coalesce(['earlier', 'same_day', 'later'][2 + sign(metadata_date - dated.snapshot_date)],
                'none') AS match_kind,
       title, video_type
FROM dated
LEFT JOIN ${metadata_days} m ON m.video_id = dated.video_id AND m.snapshot_date = metadata_date

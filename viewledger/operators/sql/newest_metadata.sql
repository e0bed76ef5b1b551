-- Each video on its own newest date.
SELECT * FROM ${metadata_days}
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY video_id)

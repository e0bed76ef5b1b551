SELECT * FROM ${metadata_days} JOIN ${stats_days} USING (video_id, snapshot_date)

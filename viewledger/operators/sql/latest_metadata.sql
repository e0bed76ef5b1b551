SELECT * FROM video_metadata WHERE snapshot_date = (SELECT max(snapshot_date) FROM video_metadata)

SELECT * FROM video_metadata

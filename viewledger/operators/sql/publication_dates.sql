-- The date of each video's earliest known publication.
SELECT video_id, timezone('UTC', min(published_at))::DATE AS published
FROM video_metadata
GROUP BY video_id

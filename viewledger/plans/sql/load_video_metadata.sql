SELECT * FROM video_metadata WHERE snapshot_date NOT IN ${replaced_dates}
UNION ALL
SELECT video_id, title, published_at, duration_seconds, duration_formatted, video_type, tags,
       category_id, thumbnail_url, snapshot_date
FROM ${listed_video_items}

SELECT channel_id, run_date AS snapshot_date, video_id, title, published_at, tags, category_id,
       thumbnail_url, view_count, like_count, comment_count, favorite_count,
       duration_seconds, duration_formatted, video_type
FROM ${flatten_video_items} JOIN ${run_catalogs} USING (channel_id, run_date, video_id)

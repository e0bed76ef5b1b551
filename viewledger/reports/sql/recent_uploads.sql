SELECT title, video_type, published_at, duration_formatted, view_count, like_count
FROM ${latest_pairs}
WHERE published_at >= TIMESTAMPTZ '2025-03-02 00:00:00+00'
ORDER BY 3 DESC

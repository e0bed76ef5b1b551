SELECT duration_text, count(*) AS item_count, duration_seconds, duration_formatted, video_type
FROM ${timed_items}
GROUP BY ALL

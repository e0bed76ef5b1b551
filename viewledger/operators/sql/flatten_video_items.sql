SELECT channel_id, data_date AS run_date, request_key, entry_no AS item_no,
       e ->> '$.id' AS video_id,
       coalesce(e ->> '$.snippet.title', '') AS title,
       try_cast(e ->> '$.snippet.publishedAt' AS TIMESTAMPTZ) AS published_at,
       duration_seconds, duration_formatted, video_type,
       coalesce(array_to_string((e -> '$.snippet.tags')::VARCHAR[], ','), '') AS tags,
       coalesce(e ->> '$.snippet.categoryId', '') AS category_id,
       coalesce(nullif(e ->> '$.snippet.thumbnails.maxresdefault.url', ''),
                nullif(e ->> '$.snippet.thumbnails.high.url', ''),
                e ->> '$.snippet.thumbnails.default.url', '') AS thumbnail_url,
       coalesce(e ->> '$.statistics.viewCount', '0')::BIGINT AS view_count,
       coalesce(e ->> '$.statistics.likeCount', '0')::BIGINT AS like_count,
       coalesce(e ->> '$.statistics.commentCount', '0')::BIGINT AS comment_count,
       coalesce(e ->> '$.statistics.favoriteCount', '0')::BIGINT AS favorite_count
FROM ${timed_items}

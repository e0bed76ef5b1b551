WITH cells AS (
    SELECT *, content -> name AS value
    FROM (SELECT *, unnest(json_keys(content)) AS name
          FROM (SELECT *, row_number() OVER () AS row_no FROM ${stored_rows}))
), violations (table_name, rule_name, snapshot_date, video_id, row_no) AS (
    SELECT DISTINCT table_name, 'missing_value', snapshot_date, video_id, row_no FROM cells
    WHERE json_type(value) = 'NULL' AND name NOT IN (
        'impressions', 'impression_ctr', 'annotation_click_through_rate', 'card_click_rate')
    UNION ALL
    SELECT DISTINCT table_name, 'negative_value', snapshot_date, video_id, row_no FROM cells
    WHERE table_name <> 'video_metadata' AND try_cast(value::VARCHAR AS DOUBLE) < 0
    UNION ALL
    SELECT 'video_metadata', 'type_mismatch', snapshot_date, video_id, NULL FROM video_metadata
    WHERE (duration_seconds <= 180 AND video_type <> 'short')
       OR (duration_seconds > 180 AND video_type <> 'full_length')
    UNION ALL
    SELECT 'video_metadata', 'published_later', snapshot_date, video_id, NULL FROM video_metadata
    WHERE timezone('UTC', published_at)::DATE > snapshot_date
)
SELECT table_name, rule_name, snapshot_date,
       count(*) AS bad_rows, count(DISTINCT video_id) AS bad_videos
FROM violations
GROUP BY ALL

WITH changes AS (
    SELECT *, to_json((title, tags, category_id, thumbnail_url, duration_seconds)) AS content,
           content IS DISTINCT FROM lag(content) OVER (PARTITION BY video_id ORDER BY snapshot_date)
               AS is_new
    FROM ${metadata_days}
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY video_id ORDER BY snapshot_date)::INT
                  AS version_no
    FROM changes
)
SELECT video_id, version_no, min(snapshot_date) AS valid_from,
       lead(valid_from) OVER (PARTITION BY video_id ORDER BY version_no) AS valid_to,
       count(*) AS snapshots, title, tags, category_id, thumbnail_url, duration_seconds
FROM numbered
GROUP BY video_id, version_no, title, tags, category_id, thumbnail_url, duration_seconds

WITH steps AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
    FROM (SELECT DISTINCT snapshot_date FROM video_metadata)
    QUALIFY previous_date IS NOT NULL
), videos AS (
    SELECT video_id, list(snapshot_date) AS seen FROM video_metadata GROUP BY video_id
)
SELECT video_id, snapshot_date, previous_date,
       CASE WHEN list_contains(seen, previous_date) THEN 'removed'
            WHEN list_min(seen) < snapshot_date THEN 'returned' ELSE 'added' END AS change_type
FROM videos JOIN steps ON list_contains(seen, snapshot_date) <> list_contains(seen, previous_date)

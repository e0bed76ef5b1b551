WITH changes AS (
    SELECT video_id, snapshot_date AS change_date,
           lag(title) OVER (PARTITION BY video_id ORDER BY snapshot_date) AS old_title,
           title AS new_title
    FROM ${metadata_days}
    WHERE title IS NOT NULL
    QUALIFY old_title <> new_title
)
SELECT video_id, change_date, old_title, new_title,
       max(view_count) FILTER (snapshot_date = change_date - 1)
           - max(view_count) FILTER (snapshot_date = change_date - 8) AS gained_before,
       max(view_count) FILTER (snapshot_date = change_date + 7)
           - max(view_count) FILTER (snapshot_date = change_date) AS gained_after,
       if(gained_before > 0, gained_after / gained_before, NULL) AS lift
FROM changes LEFT JOIN daily_video_stats USING (video_id)
GROUP BY video_id, change_date, old_title, new_title

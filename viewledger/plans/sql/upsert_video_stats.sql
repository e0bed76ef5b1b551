WITH accepted AS (
    FROM ${checked_lines}
    WHERE table_name = 'daily_video_stats' AND NOT is_blank
    QUALIFY NOT bool_or(is_bad) OVER (PARTITION BY load_id)
), winners AS (
    SELECT (record ->> 'snapshot_date')::DATE AS snapshot_date, record ->> 'video_id' AS video_id,
           (record ->> 'view_count')::BIGINT, (record ->> 'like_count')::BIGINT,
           (record ->> 'comment_count')::BIGINT, (record ->> 'favorite_count')::BIGINT
    FROM accepted
    QUALIFY row_number() OVER (PARTITION BY video_id, snapshot_date
                               ORDER BY submitted_at DESC, load_id DESC, line_no DESC) = 1
)
SELECT *, 'kept' AS merge_action
FROM daily_video_stats ANTI JOIN winners USING (video_id, snapshot_date)
UNION ALL
SELECT *, 'updated' FROM winners SEMI JOIN daily_video_stats USING (video_id, snapshot_date)
UNION ALL
SELECT *, 'inserted' FROM winners ANTI JOIN daily_video_stats USING (video_id, snapshot_date)

WITH listed AS (
    SELECT channel_id, run_date, video_id, count(*) AS n FROM ${playlist_video_ids} GROUP BY ALL
), returned AS (
    SELECT channel_id, run_date, video_id, count(*) AS n FROM ${flatten_video_items} GROUP BY ALL
)
SELECT channel_id, run_date, video_id,
       if(returned.n IS NULL, 'listed_not_returned', 'returned_not_listed') AS issue,
       coalesce(listed.n, 0) AS times_listed, coalesce(returned.n, 0) AS times_returned
FROM listed FULL JOIN returned USING (channel_id, run_date, video_id)
JOIN ${daily_runs} USING (channel_id, run_date)
WHERE is_ok AND (listed.n IS NULL OR returned.n IS NULL)

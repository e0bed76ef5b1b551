WITH gains AS (
    SELECT *,
           view_count - lag(view_count) OVER (PARTITION BY video_id ORDER BY snapshot_date) AS gain
    FROM ${observed_views}
    QUALIFY gain IS NOT NULL
), weeks AS (
    SELECT date_trunc('week', snapshot_date)::DATE AS week_start,
           count(DISTINCT video_id) AS videos, sum(gain)::BIGINT AS views_gained
    FROM gains
    GROUP BY ALL
)
SELECT w.*, p.views_gained AS previous_week_gained,
       if(p.views_gained > 0, 100 * (w.views_gained - p.views_gained) / p.views_gained, NULL)
           AS growth_pct
FROM weeks w LEFT JOIN weeks p ON p.week_start = w.week_start - 7

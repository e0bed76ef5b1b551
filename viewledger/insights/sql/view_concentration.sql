WITH ordered AS (
    SELECT snapshot_date, x, count(*) OVER whole AS n, sum(x) OVER whole AS total,
           row_number() OVER (whole ORDER BY x, video_id) AS i,
           sum(x) OVER (whole ORDER BY x DESC, video_id DESC) AS from_top
    FROM (SELECT snapshot_date, video_id, sum(views) AS x FROM daily_traffic_sources GROUP BY ALL)
    WHERE x > 0
    WINDOW whole AS (PARTITION BY snapshot_date)
)
SELECT snapshot_date, n AS videos, total::BIGINT AS total_views,
       sum(x) FILTER (n - i < ceil(n / 100)) / total AS top_1pct_share,
       min(n - i + 1) FILTER (5 * from_top >= 4 * total) AS videos_for_80pct,
       sum((2 * i - n - 1) * x) / (n * total) AS gini
FROM ordered
GROUP BY snapshot_date, n, total

WITH readings AS (
    UNPIVOT ${stats_days} ON view_count, like_count, comment_count
    INTO NAME counter_name VALUE counter_value
)
SELECT video_id, counter_name, r.snapshot_date, r.counter_value,
       peak.counter_value AS peak_value, peak.snapshot_date AS peak_date,
       peak.counter_value - r.counter_value AS shortfall
FROM readings r JOIN readings peak USING (video_id, counter_name)
WHERE peak.snapshot_date < r.snapshot_date AND peak.counter_value > r.counter_value
QUALIFY row_number() OVER (PARTITION BY video_id, counter_name, r.snapshot_date
                           ORDER BY peak.counter_value DESC, peak.snapshot_date) = 1

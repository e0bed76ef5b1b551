SELECT video_type, (snapshot_date - timezone('UTC', published_at)::DATE)::INT AS age_days,
       count(*) AS observations, avg(view_count) AS mean_views,
       list(view_count ORDER BY view_count)[(count(*) + 1) // 2] AS median_views,
       list(view_count ORDER BY view_count)[(9 * count(*) + 9) // 10] AS p90_views
FROM ${described_counters}
WHERE view_count IS NOT NULL AND age_days BETWEEN 0 AND 30
GROUP BY video_type, age_days

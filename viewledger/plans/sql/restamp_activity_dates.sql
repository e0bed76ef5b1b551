WITH backfilled AS (FROM daily_traffic_sources WHERE snapshot_date < DATE '2025-02-24')
SELECT snapshot_date AS activity_date, snapshot_date AS stored_date, * EXCLUDE (snapshot_date)
FROM backfilled
UNION ALL
SELECT snapshot_date - 3, snapshot_date, * EXCLUDE (snapshot_date)
FROM daily_traffic_sources
WHERE snapshot_date >= DATE '2025-02-24'
  AND snapshot_date - 3 NOT IN (SELECT snapshot_date FROM backfilled)

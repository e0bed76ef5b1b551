-- The dates of the rehearsed backfill.
SELECT day::DATE AS snapshot_date
FROM generate_series(DATE '2025-01-15', DATE '2025-02-21', INTERVAL 1 DAY) AS t(day)

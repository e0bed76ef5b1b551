-- The log entries of the daily job, each once.
SELECT DISTINCT * FROM run_logs
WHERE resource.type = 'cloud_run_revision' AND resource.labels.service_name = 'snapshot-daily'

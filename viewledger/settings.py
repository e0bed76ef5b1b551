"""Defaults shared across jobs. Each can be overridden by an argument wherever it is used."""

from datetime import date

# Activity metrics take this many days to finalize, so daily runs load reports with this lag.
LOOKBACK_DAYS = 3

# The daily job's log identifiers and per-run timeout.
JOB_RESOURCE_TYPE = "cloud_run_revision"
JOB_SERVICE = "snapshot-daily"
JOB_TIME_LIMIT_SECONDS = 540

# Lookback window for health checks, inclusive of both endpoints.
HEALTH_DAYS = 5

# Fixed dates that keep the results of the built-in queries reproducible.
AS_OF = date(2025, 4, 1)
FIRST_DAILY_RUN_DATE = date(2025, 2, 24)

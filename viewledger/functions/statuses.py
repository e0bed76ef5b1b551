"""SQL predicates that classify the HTTP ``status`` column. A null status means a timeout."""

STATUS_OK = 200
STATUS_THROTTLED = 429
STATUS_UNAVAILABLE = 503

IS_FAILURE = f"status IS DISTINCT FROM {STATUS_OK}"
IS_THROTTLED = f"status <=> {STATUS_THROTTLED}"
IS_OTHER_FAILURE = f"({IS_FAILURE}) AND NOT ({IS_THROTTLED})"

# Attempts start at 1. The fetcher writes attempt 0, without an API call, to clear a stale request.
IS_CALL = "attempt > 0"

"""API fetch checks: quota usage and playlist pagination completeness."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.functions.dates import utc_date
from viewledger.functions.statuses import IS_CALL, IS_OTHER_FAILURE, IS_THROTTLED
from viewledger.operators.chains import mark_reachable
from viewledger.operators.responses import IS_OK, resolve_requests
from viewledger.sources.bodies import PLAYLIST, TRAFFIC_REPORT, VIDEO_REPORT, VIDEOS

# Daily quota of the catalog API. Each call costs one unit.
DAILY_QUOTA_UNITS = 10_000

PLAYLIST_KEY = ["channel_id", "run_date", "playlist_id"]


def api_quota_usage(
    responses: DataFrame, daily_quota: int = DAILY_QUOTA_UNITS
) -> DataFrame:
    """Return calls, retries, failures and catalog quota usage per channel and fetch date."""
    catalog_units = F.count_if(F.col("kind").isin(PLAYLIST, VIDEOS))
    return (
        responses.filter(IS_CALL)
        .withColumn("fetch_date", utc_date("fetched_at"))
        .select("response_id", "channel_id", "fetch_date", "kind", "attempt", "status")
        .distinct()
        .groupBy("channel_id", "fetch_date")
        .agg(
            catalog_units.alias("catalog_units"),
            (catalog_units * 100 / daily_quota).alias("quota_pct"),
            F.count_if(F.col("kind").isin(VIDEO_REPORT, TRAFFIC_REPORT)).alias(
                "report_calls"
            ),
            F.expr("count_if(attempt > 1) AS retries"),
            F.expr(f"count_if({IS_THROTTLED}) AS throttled"),
            F.expr(f"count_if({IS_OTHER_FAILURE}) AS other_failures"),
        )
    )


def playlist_page_chain(responses: DataFrame) -> DataFrame:
    """Validate each landed playlist's pagination by following page tokens from its first page.

    The chain is 'complete' if it reaches a last page, a 'loop' if it revisits a page, and
    'broken' if a page is missing or unreadable.
    """
    pages = resolve_requests(
        responses.filter("contains(request_key, ':')"), PLAYLIST
    ).selectExpr(
        "channel_id",
        "data_date AS run_date",
        "substring_index(request_key, ':', 1) AS playlist_id",
        "substring(request_key, instr(request_key, ':') + 1) AS token",
        f"IF({IS_OK}, nullif(next_page_token, ''), NULL) AS next_token",
        f"{IS_OK} AS is_readable",
        "array_size(entries) AS ids",
    )
    is_visited = "is_reached AND is_readable"
    # Each visited page has a distinct next token unless the last one points back, forming a cycle.
    has_cycle = (
        f"count(DISTINCT IF({is_visited}, next_token, NULL)) < count_if({is_visited})"
    )
    return (
        mark_reachable(pages, PLAYLIST_KEY)
        .groupBy(*PLAYLIST_KEY)
        .agg(
            F.count("*").alias("pages_landed"),
            F.expr(f"count_if({is_visited}) AS pages_reached"),
            F.expr(f"coalesce(sum(IF({is_visited}, ids, 0)), 0) AS ids_reached"),
            F.expr(
                f"""CASE WHEN bool_or({is_visited} AND next_token IS NULL) THEN 'complete'
                         WHEN {has_cycle} THEN 'loop' ELSE 'broken' END AS chain_status"""
            ),
        )
    )

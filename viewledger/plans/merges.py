"""Merge corrections into stored tables by key.

Only the affected partitions are read and rewritten. Merges are idempotent, and a merge that is
interrupted at any point can be completed by rerunning it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.functions.dates import DayRange
from viewledger.operators.decoding import activity_rows
from viewledger.operators.frames import union_by_name
from viewledger.operators.groups import top_n_per_group
from viewledger.operators.responses import IS_OK, resolve_requests
from viewledger.operators.snapshots import collect_dates
from viewledger.runtime import checkpoint, stage_as_parquet
from viewledger.schemas import STATS, TRAFFIC, VIDEO_DAY_KEY, Table
from viewledger.sources.bodies import TRAFFIC_REPORT
from viewledger.sources.layers import LayeredTable
from viewledger.sources.load_files import extract_accepted_rows, validate_lines
from viewledger.sources.warehouse import Warehouse

_CATALOG_LAYERS = Table(
    "current_catalog",
    {
        "video_id": "string",
        "title": "string",
        "published_at": "timestamp",
        "duration_seconds": "bigint",
        "video_type": "string",
        "tags": "string",
        "category_id": "string",
        "first_seen": "date",
        "last_seen": "date",
        "layer": "int",
    },
    partition="layer",
    required=("video_id",),
)
CATALOG_VALUE_COLUMNS = (
    "title",
    "published_at",
    "duration_seconds",
    "video_type",
    "tags",
    "category_id",
)


def merge_revised_traffic(
    warehouse: Warehouse, responses: DataFrame, period: DayRange
) -> DataFrame:
    """Replace the traffic rows of each video and date that has a valid report in the period.

    Unlike a backfill, this keeps the stored rows of a video whose report failed or never landed.
    Returns the merged table with an ``origin`` column: 'stored' or 'revised'.
    """
    reports = checkpoint(
        resolve_requests(responses.filter(period.holds("data_date")), TRAFFIC_REPORT)
        .filter(IS_OK)
        .selectExpr(
            "channel_id", "request_key", "data_date AS snapshot_date", "entries"
        )
    )
    revised_keys = stage_as_parquet(
        reports.selectExpr("request_key AS video_id", "snapshot_date").distinct()
    )

    def apply_revisions(existing: DataFrame) -> DataFrame:
        unchanged = existing.join(revised_keys, list(VIDEO_DAY_KEY), "left_anti")
        return union_by_name([unchanged, activity_rows(TRAFFIC, reports)])

    warehouse.rewrite(TRAFFIC, collect_dates(revised_keys), apply_revisions)
    return _labelled(
        warehouse,
        TRAFFIC,
        revised_keys.withColumn("origin", F.lit("revised")),
        "stored",
    )


def upsert_stats(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Upsert accepted load files into the stats table; a key's latest line replaces the whole row.

    Returns the merged table with a ``merge_action`` column: 'kept', 'updated' or 'inserted'.
    """
    validated = stage_as_parquet(
        validate_lines(lines.filter(F.col("table_name") == STATS.name))
    )
    newest_first = [F.desc("submitted_at"), F.desc("load_id"), F.desc("line_no")]
    updates = checkpoint(
        top_n_per_group(
            extract_accepted_rows(validated, STATS), VIDEO_DAY_KEY, newest_first
        ).select(*STATS.columns)
    )
    affected_dates = collect_dates(updates)
    warehouse.finish_rewrites(STATS)
    existing_keys = (
        warehouse.read(STATS, affected_dates)
        .selectExpr(*VIDEO_DAY_KEY, "true AS is_stored")
        .distinct()
    )
    merge_actions = stage_as_parquet(
        updates.join(existing_keys, list(VIDEO_DAY_KEY), "left").selectExpr(
            *VIDEO_DAY_KEY, "IF(is_stored, 'updated', 'inserted') AS merge_action"
        )
    )

    def apply_updates(existing: DataFrame) -> DataFrame:
        return union_by_name(
            [existing.join(merge_actions, list(VIDEO_DAY_KEY), "left_anti"), updates]
        )

    warehouse.rewrite(STATS, affected_dates, apply_updates)
    return _labelled(warehouse, STATS, merge_actions, "kept")


def _labelled(
    warehouse: Warehouse, table: Table, labels: DataFrame, default: str
) -> DataFrame:
    """Return the table joined with a merge's per-key labels. The labels are not persisted."""
    label_column = labels.columns[-1]
    joined = warehouse.read(table).join(labels, list(VIDEO_DAY_KEY), "left")
    return joined.select(*table.columns, label_column).fillna({label_column: default})


def _latest_catalog_records(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("video_id").agg(
        *(
            F.expr(f"max(struct(last_seen, {name})).{name} AS {name}")
            for name in CATALOG_VALUE_COLUMNS
        ),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


CURRENT_CATALOG = LayeredTable(_CATALOG_LAYERS, _latest_catalog_records)


def merge_into_current_catalog(warehouse: Warehouse, metadata: DataFrame) -> None:
    """Merge metadata snapshots into the catalog of each video's latest metadata.

    Every column is aggregated with min or max, so late and replayed snapshots can arrive in any
    order without overwriting newer values.
    """
    incoming = metadata.selectExpr(
        "video_id",
        *CATALOG_VALUE_COLUMNS,
        "snapshot_date AS first_seen",
        "snapshot_date AS last_seen",
    )
    CURRENT_CATALOG.merge(warehouse, incoming)


def read_current_catalog(warehouse: Warehouse) -> DataFrame:
    """Return every video ever seen, with ``is_listed`` true for those in the latest snapshot."""
    latest_date = warehouse.read(_CATALOG_LAYERS).agg(F.max("last_seen")).scalar()
    return CURRENT_CATALOG.read(warehouse).withColumn(
        "is_listed", F.col("last_seen") == latest_date
    )

"""Ordered row numbering that avoids shuffling an entire group into one partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.llm.documents import stored

# monotonically_increasing_id() stores the row number in this many low bits, below the partition ID.
_ROW_BITS = 33


def materialize_with_ordered_ids(
    df: DataFrame, order_by: Sequence[Column | str], id_col: str
) -> DataFrame:
    """Sort and materialize the rows, adding a unique ID that increases in ``order_by`` order.

    IDs are not consecutive. ``order_by`` must uniquely identify each row.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return stored(sorted_df.withColumn(id_col, F.monotonically_increasing_id()))


def with_group_index(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``index``, the row's zero-based position in its group, and ``width``, the group size.

    A large group is sorted across multiple range partitions, and each partition's indexes are then
    offset by the group's row count in the preceding ones. Duplicate rows are also spread across
    partitions. ``group_col`` must not contain nulls.
    """
    with_tiebreaker = stored(df.withColumn("tie", F.monotonically_increasing_id()))
    with_ids = materialize_with_ordered_ids(
        with_tiebreaker, [group_col, *order_by, "tie"], "slot"
    )
    with_ids = with_ids.withColumn("range", F.shiftright("slot", _ROW_BITS))
    running_total = f"sum(size) OVER (PARTITION BY {group_col} ORDER BY range)"
    offsets = (
        with_ids.groupBy(group_col, "range")
        .agg(F.min("slot").alias("first"), F.count("*").alias("size"))
        .selectExpr(
            group_col,
            "range",
            f"{running_total} - size - first AS shift",
            f"sum(size) OVER (PARTITION BY {group_col}) AS width",
        )
    )
    with_offsets = with_ids.join(offsets, [group_col, "range"])
    return with_offsets.selectExpr(*df.columns, "slot + shift AS index", "width")

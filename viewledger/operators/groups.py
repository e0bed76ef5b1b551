"""Skew-safe window operations for groups that may be too large for one task.

A standard window shuffles a whole group to a single task, and one channel, date or file can hold a
third of all rows. These operators return exactly the same results while avoiding that bottleneck.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Control how a group is split across tasks: by hash salt, sampled range bounds, or integer ranges.
SALT_BUCKETS = 1024
SAMPLED_RANGE_BUCKETS = 256
VALUES_PER_RANGE_BUCKET = 65_536

# Row count above which a group is considered skewed, and the maximum number of hot keys to broadcast.
CROWDED_ROWS = 100_000
MAX_CROWDED_GROUPS = 10_000

# Maximum Bloom filter size in 64-bit words. A million keys give a 3% false positive rate.
FILTER_WORDS = 2**19


def top_n_per_group(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str], limit: int = 1
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their row number in ``place``.

    Spark applies the limit to each group before the shuffle, for limits up to
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000 by default).
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn("place", row_number).filter(f"place <= {limit:d}")


def prepare_for_skew_join(df: DataFrame) -> DataFrame:
    """Rebalance an aggregated DataFrame before joining it to one that may have a hot key.

    Adaptive query execution splits a skewed join only if both sides are shuffled for it. Without
    the hint, an aggregate on the join key would reuse its existing partitioning.
    """
    return df.hint("rebalance")


def split_by_key_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that may match ``keys`` and those that definitely do not.

    Uses a broadcast, single-hash Bloom filter of bounded size, so ``rows`` is not shuffled. Rows
    with the same key end up in the same output, and more keys only raise the false positive rate.
    """
    key_hash = f"xxhash64({', '.join(keys.columns)})"
    word_index = F.expr(f"pmod(shiftright({key_hash}, 6), {FILTER_WORDS})")
    bit_mask = F.expr(f"shiftleft(1L, int({key_hash} & 63))")
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0)
    return tuple(
        rows.join(F.broadcast(bloom_filter), is_set, how)
        for how in ("left_semi", "left_anti")
    )


def filter_to_groups(rows: DataFrame, sizes: DataFrame) -> DataFrame:
    """Filter ``rows`` to the groups in ``sizes``, using null-safe key equality.

    ``sizes`` holds each group's key columns and row ``count``. The most skewed groups are matched
    with a broadcast join, so their rows are never shuffled.
    """
    key = F.struct(*(name for name in sizes.columns if name != "count")).alias("_key")
    keyed_df = rows.select("*", key)
    key_counts = sizes.select(key, "count")
    largest_first = key_counts.filter(f"count > {CROWDED_ROWS}").orderBy(
        F.desc("count"), "_key"
    )
    hot_keys = F.broadcast(largest_first.limit(MAX_CROWDED_GROUPS))
    non_skewed_df = keyed_df.join(hot_keys, "_key", "left_anti").join(
        prepare_for_skew_join(key_counts), "_key", "left_semi"
    )
    return (
        keyed_df.join(hot_keys, "_key", "left_semi")
        .unionByName(non_skewed_df)
        .drop("_key")
    )


def hash_salt(column: str) -> Column:
    """Build a salt for ``with_group_aggregates`` from a column that varies within the group."""
    return F.expr(f"pmod(xxhash64({column}), {SALT_BUCKETS})")


def with_group_aggregates(
    rows: DataFrame, group: Sequence[str], lane: Column, *aggregates: Column
) -> DataFrame:
    """Give every row aggregates of its whole group. The group's columns must not be null.

    The totals are copied once per lane in use and joined back on group and lane, so that a large
    group is spread over as many tasks as it has lanes. ``rows`` is read twice.
    """
    salted_df = rows.withColumn("_lane", lane)
    aggregates_df = (
        salted_df.groupBy(*group)
        .agg(*aggregates, F.collect_set("_lane").alias("_lane"))
        .withColumn("_lane", F.explode("_lane"))
    )
    return salted_df.join(aggregates_df, [*group, "_lane"]).drop("_lane")


def with_running(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    band: Column,
    **aggregates: tuple[str, str],
) -> DataFrame:
    """Add running aggregates over each group, up to and including the current row.

    Each keyword argument pairs 'sum', 'min' or 'max' with a SQL expression. It adds a column
    ``<name>`` with the running aggregate and ``<name>_overall`` with that of the whole group.

    ``band`` assigns rows to range buckets and must be non-decreasing in ascending ``order``. The
    window is partitioned by group and bucket, and each bucket starts with a seed row holding the
    aggregate of all preceding buckets. ``rows`` is read twice.
    """
    bucketed_df = rows.withColumns(
        {
            "_band": band,
            **{name: F.expr(value) for name, (_, value) in aggregates.items()},
        }
    )

    def format_exprs(template: str) -> list[str]:
        return [
            template.format(f=function, c=name)
            for name, (function, _) in aggregates.items()
        ]

    group_window = f"PARTITION BY {', '.join(group)}"
    preceding_window = f"{group_window} ORDER BY _band ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    seeds_df = (
        bucketed_df.groupBy(*group, "_band")
        .agg(*map(F.expr, format_exprs("{f}({c}) AS {c}")))
        .selectExpr(
            *group,
            "_band",
            "true AS _is_seed",
            *format_exprs(f"{{f}}({{c}}) OVER ({group_window}) AS {{c}}_overall"),
            *format_exprs(f"{{f}}({{c}}) OVER ({preceding_window}) AS {{c}}"),
        )
    )
    running_window = f"""{group_window}, _band ORDER BY _is_seed NULLS LAST, {", ".join(order)}
                 ROWS UNBOUNDED PRECEDING"""
    return (
        bucketed_df.unionByName(seeds_df, allowMissingColumns=True)
        .selectExpr(
            *rows.columns,
            "_is_seed",
            *format_exprs(f"{{f}}({{c}}) OVER ({running_window}) AS {{c}}"),
            *format_exprs(
                f"first({{c}}_overall) OVER ({running_window}) AS {{c}}_overall"
            ),
        )
        .filter("_is_seed IS NULL")
        .drop("_is_seed")
    )


def sampled_range_bucket(rows: DataFrame, column: str) -> Column:
    """Build a range bucket for ``with_running`` from a column of unknown distribution, such as text.

    The bucket bounds are sampled by hash, so they are deterministic across evaluations.
    """
    bounds = (
        rows.select(column)
        .distinct()
        .orderBy(F.xxhash64(column), column)
        .limit(SAMPLED_RANGE_BUCKETS)
        .agg(F.sort_array(F.collect_list(column)))
        .scalar()
    )
    return F.array_position(
        F.sort_array(F.array_append(bounds, F.col(column))), F.col(column)
    )


def cumulative_distribution(
    rows: DataFrame, group: Sequence[str], value: str
) -> DataFrame:
    """Compute the exact cumulative distribution of a non-null integer column per group.

    Returns one row per group and distinct value. ``holders`` is the value's frequency.
    ``rows_through`` and ``sum_through`` are the cumulative count and sum, including that value;
    ``rows_through_overall`` and ``sum_through_overall`` are the group totals. Ranks, percentiles
    and shares can be derived from these without sorting the input rows.
    """
    value_counts = rows.groupBy(*group, value).agg(F.count("*").alias("holders"))
    return with_running(
        value_counts,
        group,
        order=[value],
        band=F.expr(f"{value} DIV {VALUES_PER_RANGE_BUCKET}"),
        rows_through=("sum", "holders"),
        sum_through=("sum", f"holders * {value}"),
    )

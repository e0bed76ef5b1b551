"""Approximate aggregations using mergeable sketches, where exact ones would shuffle every row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.functions.tags import parse_tags
from viewledger.operators.snapshots import day_range_window, video_days

# 2**14 registers give a standard error of 0.8%, in at most 16 KB per sketch.
REACH_SKETCH_BITS = 14
REACH_PERIODS = (1, 7, 28)

# The relative rank error of a reported percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# Tracking this many tags keeps each count's error below 0.04% of all tag occurrences.
MAX_TRACKED_TAGS = 10_000
SKETCH_MERGE_GROUPS = 256


def reach_sketches(traffic: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the viewed videos for each traffic source and day."""
    sketch = F.hll_sketch_agg(F.xxhash64("video_id"), REACH_SKETCH_BITS)
    viewed = traffic.filter("views > 0")
    return viewed.groupBy("traffic_source_type", "snapshot_date").agg(
        sketch.alias("videos")
    )


def active_videos(sketches: DataFrame) -> DataFrame:
    """Estimate distinct videos per source over the trailing 1, 7 and 28 days.

    Distinct counts are not additive, but ``reach_sketches`` can be merged, which avoids rescanning
    the traffic table.
    """
    unions = {
        days: F.hll_union_agg("videos").over(
            day_range_window(1 - days, 0, of="traffic_source_type")
        )
        for days in REACH_PERIODS
    }
    return sketches.select(
        "traffic_source_type",
        "snapshot_date",
        *(
            F.hll_sketch_estimate(union).alias(f"videos_{days}d")
            for days, union in unions.items()
        ),
    )


def view_quantiles(metadata: DataFrame, stats: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of lifetime views per day and video type."""
    quantiles = F.percentile_approx("view_count", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        video_days(metadata, stats)
        .filter("view_count IS NOT NULL")
        .groupBy("snapshot_date", "video_type")
        .agg(
            F.count("*").alias("videos"),
            quantiles[0].alias("p50_views"),
            quantiles[1].alias("p90_views"),
            quantiles[2].alias("p99_views"),
        )
    )


def frequent_tags(metadata: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the tags with at least ``min_share`` of all tag occurrences, with estimated counts.

    Counts come from a frequent-items sketch, so the long tail of tags is never shuffled. To avoid
    false negatives, tags down to 90% of that share are also reported.
    """
    if min_share * MAX_TRACKED_TAGS < 40:
        raise ValueError(
            f"The sketch cannot tell shares below {40 / MAX_TRACKED_TAGS} apart"
        )
    share_threshold = 0.9 * min_share
    merged_sketch = f"approx_top_k_combine(sketch, {MAX_TRACKED_TAGS})"
    return (
        metadata.select(F.explode(parse_tags()).alias("tag"))
        .groupBy((F.spark_partition_id() % SKETCH_MERGE_GROUPS).alias("merger"))
        .agg(
            F.expr(f"approx_top_k_accumulate(tag, {MAX_TRACKED_TAGS}) AS sketch"),
            F.count("tag").alias("uses"),
        )
        # Group by a constant: in a global aggregate, a task with no sketch still tries to merge,
        # which fails in Spark.
        .groupBy(F.lit(True).alias("everything"))
        .agg(
            F.expr(
                f"approx_top_k_estimate({merged_sketch}, {int(2 / share_threshold)}) AS top"
            ),
            F.sum("uses").alias("uses"),
        )
        .selectExpr("uses", "inline(top) AS (tag, estimated_rows)")
        .filter(F.col("estimated_rows") >= F.col("uses") * share_threshold)
        .drop("uses")
    )

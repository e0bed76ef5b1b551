"""Power-law decay model of each video's daily views."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.operators.snapshots import (
    diff_from_previous,
    days_since_previous,
    observed_views,
    publication_date,
)


def view_decay_fit(
    stats: DataFrame, metadata: DataFrame, min_points: int = 5
) -> DataFrame:
    """Fit a least-squares regression of ln(daily view gain) on ln(1 + age in days) per video.

    This is a power law: a slope near 0 indicates an evergreen video, a steep one rapid decay.
    """
    publication_dates = metadata.groupBy("video_id").agg(
        publication_date().alias("published")
    )
    return (
        observed_views(stats)
        .withColumn(
            "gain", F.when(days_since_previous() == 1, diff_from_previous("view_count"))
        )
        .join(publication_dates, "video_id")
        .filter("gain > 0 AND snapshot_date >= published")
        .selectExpr(
            "video_id",
            "log1p(datediff(snapshot_date, published)) AS x",
            "ln(gain) AS y",
        )
        .groupBy("video_id")
        .agg(
            F.count("*").alias("points"),
            F.expr("IF(min(y) = max(y), 0, regr_slope(y, x)) AS slope"),
            F.expr("IF(min(y) = max(y), min(y), regr_intercept(y, x)) AS intercept"),
            F.expr("IF(min(y) = max(y), NULL, regr_r2(y, x)) AS r_squared"),
        )
        .filter(F.col("points") >= min_points)
    )

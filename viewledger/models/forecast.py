"""Forecast each video's views over the next week.

History is bucketed into weeks, the last of which ends on the cutoff. Each video-week is a training
example: the features describe that week, and the label is the next week's view gain. Gains span
many orders of magnitude, so the model is a log-log linear regression.
"""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.functions.durations import SHORT
from viewledger.models import linear
from viewledger.operators.snapshots import (
    diff_from_previous,
    day_range_window,
    days_since_previous,
    latest_value,
    observed_views,
    filter_by_date,
    publication_date,
)
from viewledger.runtime import checkpoint
from viewledger.sources.dataset import publish

log = logging.getLogger(__name__)

HORIZON_DAYS = 7
MODEL_NAME = "view_forecast_model"

# A rate is one snapshot's gain, scaled to a week. The median and minimum are included alongside the
# mean because one viral day is a poor predictor of the next week. Indicators flag missing values.
FEATURES = (
    "log1p(coalesce(typical_rate, 0))",
    "log1p(coalesce(last_rate, 0))",
    "log1p(coalesce(lowest_rate, 0))",
    "log1p(coalesce(mean_rate, 0))",
    "log1p(coalesce(earlier_rate, typical_rate, 0))",
    "log1p(greatest(views, 0))",
    "log1p(greatest(age_days, 0))",
    "1 / (1 + greatest(age_days, 0))",
    "IF(typical_rate IS NULL, log1p(greatest(views, 0) / (1 + greatest(age_days, 0))), 0)",
    "double(typical_rate IS NULL)",
    "double(age_days IS NULL)",
    f"double(video_type <=> '{SHORT}')",
)


def build_weekly_examples(
    stats: DataFrame, metadata: DataFrame, cutoff: date
) -> DataFrame:
    """Build one row per video and week-ending date with known views, using data up to ``cutoff``.

    Each row has ``features``, that week's baseline_gain, and next_gain (null on the cutoff).
    """
    within_cutoff = F.col("snapshot_date") <= cutoff
    days_to_week_end = F.datediff(F.lit(cutoff), "snapshot_date") % HORIZON_DAYS
    prev_week, next_week = (
        day_range_window(n, n) for n in (-HORIZON_DAYS, HORIZON_DAYS)
    )
    videos = (
        metadata.filter(within_cutoff)
        .groupBy("video_id")
        .agg(
            publication_date().alias("published"),
            latest_value("video_type").alias("video_type"),
        )
    )
    return (
        observed_views(stats.filter(within_cutoff))
        .withColumn(
            "rate",
            diff_from_previous("view_count") / days_since_previous() * HORIZON_DAYS,
        )
        .withColumns(
            {"rate": F.expr("IF(rate < 0, NULL, rate)"), "days_left": days_to_week_end}
        )
        .groupBy(
            "video_id", F.date_add("snapshot_date", "days_left").alias("snapshot_date")
        )
        .agg(
            F.expr("max(view_count) FILTER (WHERE days_left = 0) AS views"),
            F.median("rate").alias("typical_rate"),
            F.expr(
                "min_by(rate, days_left) FILTER (WHERE rate IS NOT NULL) AS last_rate"
            ),
            F.min("rate").alias("lowest_rate"),
            F.avg("rate").alias("mean_rate"),
        )
        .select(
            "*",
            F.max("typical_rate").over(prev_week).alias("earlier_rate"),
            F.max("views").over(prev_week).alias("views_before"),
            F.max("views").over(next_week).alias("views_after"),
        )
        .filter("views IS NOT NULL")
        .join(videos, "video_id", "left")
        .withColumn("age_days", F.datediff("snapshot_date", "published"))
        .selectExpr(
            "video_id",
            "snapshot_date",
            "views",
            "greatest(views - coalesce(views_before, 0), 0) AS baseline_gain",
            "IF(views_after < views, 0, views_after - views) AS next_gain",
            f"array({', '.join(FEATURES)}) AS features",
        )
    )


def forecast_next_week(
    stats: DataFrame, metadata: DataFrame, folder: str, cutoff: date
) -> DataFrame:
    """Predict each video's gain in the week after ``cutoff`` with the model saved in ``folder``."""
    model = linear.load_model(stats.sparkSession, folder, MODEL_NAME)
    cutoff_examples = filter_by_date(
        build_weekly_examples(stats, metadata, cutoff), cutoff
    )
    return _with_predictions(model, cutoff_examples).select(
        "video_id", "predicted_gain"
    )


def train_and_test(stats: DataFrame, metadata: DataFrame, folder: str) -> DataFrame:
    """Train on all but the last stored week, and forecast that held-out week.

    Saves the model and its error in ``folder``, along with the error of a naive baseline that
    repeats the previous week.
    """
    last_day = stats.agg(F.max("snapshot_date")).first()[0] or date.today()
    cutoff = last_day - timedelta(HORIZON_DAYS)
    examples = checkpoint(build_weekly_examples(stats, metadata, cutoff))
    train_df = linear.to_training_set(
        examples.filter("next_gain IS NOT NULL"), "log1p(next_gain)"
    )
    test_df = filter_by_date(examples, cutoff)
    if train_df.isEmpty():
        log.warning(
            "No whole week to learn from before %s; repeating the last week", cutoff
        )
        model = []
    else:
        model = linear.get_weights(
            LinearRegression(solver="normal", regParam=0.001).fit(train_df)
        )
    forecasts = _with_predictions(model, test_df)
    results = forecasts.join(
        observed_views(filter_by_date(stats, last_day)), "video_id"
    ).selectExpr(
        "video_id",
        "greatest(view_count - views, 0) AS actual_gain",
        "baseline_gain",
        "predicted_gain",
    )
    error_metrics = results.selectExpr(
        "count(*) AS videos",
        "avg(pow(log1p(predicted_gain) - log1p(actual_gain), 2)) AS model_error",
        "avg(pow(log1p(baseline_gain) - log1p(actual_gain), 2)) AS baseline_error",
        f"'{linear.model_kind(model)}' AS model",
    )
    linear.save_model(stats.sparkSession, model, folder, MODEL_NAME)
    publish(error_metrics, folder, "view_forecast_errors")
    return results


def _with_predictions(model: linear.Weights, examples: DataFrame) -> DataFrame:
    if not model:
        return examples.selectExpr("*", "double(baseline_gain) AS predicted_gain")
    # No counter can gain more than e**44, so clamping there keeps forecasts finite without
    # affecting valid predictions.
    log_gain = f"least(greatest({linear.linear_score_sql(model)}, 0), 44)"
    return examples.selectExpr("*", f"expm1({log_gain}) AS predicted_gain")

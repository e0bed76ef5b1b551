"""Logistic regression that predicts subscriber gains from a video's daily viewing metrics."""

from __future__ import annotations

import logging

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.models import linear
from viewledger.operators.snapshots import resolve_snapshot_date, deduplicate_video_days
from viewledger.runtime import checkpoint
from viewledger.schemas import VIDEO_DAY_KEY
from viewledger.sources.dataset import publish

log = logging.getLogger(__name__)

MODEL_NAME = "subscriber_gain_model"

VIEWING_METRICS = (
    "estimated_minutes_watched",
    "average_view_duration_seconds",
    "average_view_percentage",
    "shares",
)
IMPLIED_VIEWS = (
    "try_divide(60 * estimated_minutes_watched, average_view_duration_seconds)"
)

# The metrics are heavy-tailed, so each is log-transformed. Each also has a missing-value indicator.
FEATURES = tuple(
    feature
    for metric in (*VIEWING_METRICS, IMPLIED_VIEWS)
    for feature in (f"log1p(greatest({metric}, 0))", f"double({metric} IS NULL)")
)


def build_viewing_examples(analytics: DataFrame) -> DataFrame:
    """Build one row per video and day, with ``features`` and the ``gained_any`` label."""
    return deduplicate_video_days(
        analytics, *VIEWING_METRICS, "subscribers_gained"
    ).selectExpr(
        *VIDEO_DAY_KEY,
        "subscribers_gained > 0 AS gained_any",
        f"array({', '.join(FEATURES)}) AS features",
    )


def score_with_saved_model(analytics: DataFrame, folder: str) -> DataFrame:
    """Predict the probability of a subscriber gain per video and day with the model in ``folder``."""
    model = linear.load_model(analytics.sparkSession, folder, MODEL_NAME)
    return _score_examples(model, build_viewing_examples(analytics))


def train_and_test(analytics: DataFrame, folder: str, test_days: int = 7) -> DataFrame:
    """Train on all but the last ``test_days`` days, and score those held-out days.

    Saves the model and its Brier score in ``folder``, along with the score of a baseline that
    always predicts the training base rate.
    """
    is_test = F.col("snapshot_date") > F.date_sub(
        resolve_snapshot_date(analytics), test_days
    )
    examples = checkpoint(
        build_viewing_examples(analytics)
        .filter("gained_any IS NOT NULL")
        .withColumn("is_test", is_test)
    )
    train_df = linear.to_training_set(
        examples.filter("NOT is_test"), "double(gained_any)"
    )
    test_df = examples.filter("is_test")
    base_rate = train_df.agg(F.avg("label")).first()[0]
    if base_rate is None:
        log.warning(
            "No day to learn from before the last %d; predicting even odds", test_days
        )
        base_rate, model = 0.5, []
    else:
        # With so few features, iteratively reweighted least squares (IRLS) needs far fewer passes
        # than a gradient-based solver.
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=0.001, tol=1e-4
        )
        model = linear.get_weights(estimator.fit(train_df))
    predictions = _score_examples(model, test_df)
    error_metrics = predictions.selectExpr(
        "count(*) AS video_days",
        "avg(pow(probability - double(gained_any), 2)) AS model_error",
        f"avg(pow(double({base_rate}) - double(gained_any), 2)) AS baseline_error",
        f"'{linear.model_kind(model)}' AS model",
    )
    linear.save_model(analytics.sparkSession, model, folder, MODEL_NAME)
    publish(error_metrics, folder, "subscriber_gain_errors")
    return predictions


def _score_examples(model: linear.Weights, examples: DataFrame) -> DataFrame:
    probability = f"1 / (1 + exp(-{linear.linear_score_sql(model) if model else 0})) AS probability"
    return examples.selectExpr(*VIDEO_DAY_KEY, "gained_any", probability)

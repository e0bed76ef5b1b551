"""Helpers shared by the two linear models. Features are stored as a plain array of doubles."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegressionModel,
    LinearRegressionModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.sources.dataset import publish

# The intercept followed by the coefficients. Empty for the untrained fallback model.
Weights = list[float]


def to_training_set(examples: DataFrame, label: str) -> DataFrame:
    """Select the features vector and label for an estimator. ``label`` is a SQL expression."""
    features = array_to_vector("features").alias("features")
    return examples.select(features, F.expr(label).alias("label"))


def get_weights(
    model: LinearRegressionModel | GeneralizedLinearRegressionModel,
) -> Weights:
    return [model.intercept, *model.coefficients.toArray().tolist()]


def model_kind(weights: Weights) -> str:
    return "regression" if weights else "fallback"


def save_model(spark: SparkSession, weights: Weights, folder: str, name: str) -> None:
    columns = {
        "model": F.lit(model_kind(weights)),
        "weights": F.lit(weights).cast("array<double>"),
    }
    publish(spark.range(0, 1, 1, 1).withColumns(columns).drop("id"), folder, name)


def load_model(spark: SparkSession, folder: str, name: str) -> Weights:
    return spark.read.parquet(f"{folder}/{name}").first().weights


def linear_score_sql(weights: Weights) -> str:
    """Build SQL for the model's weighted sum of ``features``, so scoring can use Spark codegen.

    The score is rounded to six decimals to keep reruns reproducible: the last digits of the
    weights depend on the order in which task results were summed.
    """
    terms = (
        f"double({weight}) * features[{i}]" for i, weight in enumerate(weights[1:])
    )
    return f"round(double({weights[0]}) + {' + '.join(terms)}, 6)"

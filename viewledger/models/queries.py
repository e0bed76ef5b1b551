"""Predefined queries that run the sketches and models on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from viewledger.models import clusters, decay, forecast, sketches, subscribers
from viewledger.runtime import new_scratch_path
from viewledger.schemas import ANALYTICS, METADATA, STATS, TRAFFIC
from viewledger.sources.dataset import publish, read_table, read_tables


def approx_active_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct viewed videos per traffic source over the trailing 1, 7 and 28 days."""
    daily_sketches = sketches.reach_sketches(read_table(spark, data_dir, TRAFFIC))
    return sketches.active_videos(
        publish(daily_sketches, new_scratch_path(spark), "reach_sketches")
    )


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of lifetime views per day and video type."""
    return sketches.view_quantiles(*read_tables(spark, data_dir, METADATA, STATS))


def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent tags across all metadata history, with approximate counts."""
    return sketches.frequent_tags(read_table(spark, data_dir, METADATA))


def view_decay_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a decay curve to each video's daily views."""
    return decay.view_decay_fit(*read_tables(spark, data_dir, STATS, METADATA))


def traffic_mix_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group videos into five clusters by traffic source mix."""
    traffic = read_table(spark, data_dir, TRAFFIC)
    return clusters.cluster_traffic_mixes(traffic, new_scratch_path(spark))


def view_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's predicted and actual view gain for the last stored week."""
    stats, metadata = read_tables(spark, data_dir, STATS, METADATA)
    return forecast.train_and_test(stats, metadata, new_scratch_path(spark))


def subscriber_gain_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of gaining a subscriber for each video and day of the last week."""
    return subscribers.train_and_test(
        read_table(spark, data_dir, ANALYTICS), new_scratch_path(spark)
    )

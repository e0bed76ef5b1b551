"""Run each streaming query over all available data in a directory and return its output table."""

from pyspark.sql import DataFrame, SparkSession
from viewledger.runtime import new_scratch_path
from viewledger.schemas import RESPONSES, RUN_LOGS, STATS, STORED_TABLES, TRAFFIC
from viewledger.sources.dataset import read_table, stream_table
from viewledger.sources.warehouse import Warehouse
from viewledger.streaming import fetches, run_status, totals


def _new_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_scratch_path(spark))


def stream_traffic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return views and watch minutes per day and traffic source, deduplicating redelivered rows."""
    warehouse = _new_warehouse(spark)
    traffic_df = stream_table(spark, data_dir, TRAFFIC)
    totals.start_traffic_totals(traffic_df, warehouse).awaitTermination()
    return warehouse.read(totals.TRAFFIC_TOTALS)


def stream_video_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's latest counters and the views gained since its previous snapshot."""
    warehouse = _new_warehouse(spark)
    stats_df = stream_table(spark, data_dir, STATS)
    totals.start_video_counters(stats_df, warehouse).awaitTermination()
    return totals.VIDEO_COUNTERS.read(warehouse).drop("previous_views")


def stream_request_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return throttling and failure rates per call kind over sliding one-hour windows."""
    warehouse = _new_warehouse(spark)
    responses_df = stream_table(spark, data_dir, RESPONSES)
    fetches.start_request_failures(responses_df, warehouse).awaitTermination()
    return warehouse.read(fetches.REQUEST_FAILURES).drop("period")


def stream_fetch_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's fetch sessions, flagging those that exceed the job time limit."""
    warehouse = _new_warehouse(spark)
    responses_df = stream_table(spark, data_dir, RESPONSES)
    fetches.start_fetch_sessions(responses_df, warehouse).awaitTermination()
    return warehouse.read(fetches.FETCH_SESSIONS).drop("period")


def stream_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each logged run: complete, failed or timed out."""
    warehouse = _new_warehouse(spark)
    logs_df = stream_table(spark, data_dir, RUN_LOGS)
    run_status.start_run_status(logs_df, warehouse).awaitTermination()
    return warehouse.read(run_status.RUN_STATUS).drop("period")

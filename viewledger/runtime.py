"""Spark session utilities: shared storage, reliable checkpoints and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from viewledger.sources import folders

Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 12

# Thread-local Spark property, inherited by concurrent actions.
_SCRATCH_DIR_KEY = "viewledger.scratch.folder"


def session_builder(app_name: str = "viewledger") -> SparkSession.Builder:
    """Return a session builder tuned for these jobs. The caller sets the master and resources."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Responses compress well and are costly to parse, so even small files are worth splitting.
        .config("spark.sql.files.openCostInBytes", "512k")
    )


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors reach, named by ``spark.checkpoint.dir``.

    Only a local session may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="viewledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    parent_dir = spark.sparkContext.getLocalProperty(
        _SCRATCH_DIR_KEY
    ) or get_shared_dir(spark)
    return f"{parent_dir}/viewledger-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data staged in the block on success. Returned DataFrames must not depend on it."""
    previous_dir = spark.sparkContext.getLocalProperty(_SCRATCH_DIR_KEY)
    with folders.kept_on_failure(spark, get_shared_dir(spark)) as scratch_dir:
        spark.sparkContext.setLocalProperty(_SCRATCH_DIR_KEY, scratch_dir)
        try:
            yield
        finally:
            spark.sparkContext.setLocalProperty(_SCRATCH_DIR_KEY, previous_dir)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stage_as_parquet(df: DataFrame, path: str | None = None) -> DataFrame:
    """Like ``checkpoint``, but use Parquet for scan pruning and accurate join size estimates."""
    path = path or new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so that stragglers don't leave the cluster idle.

    Waits for all actions to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]

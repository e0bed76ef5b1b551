import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from viewledger.runtime import session_builder
from viewledger.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.comparing")

# Reduce the fixed overhead of thousands of tiny jobs without affecting query plans.
SMALL_DATA_SPARK_CONF = {
    "spark.buffer.pageSize": "1m",
    "spark.checkpoint.compress": "false",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    repo_root = str(Path(__file__).parent.parent)
    session = (
        session_builder("viewledger-tests")
        .master("local[*]")
        .config(map=SMALL_DATA_SPARK_CONF)
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        # The machine's default checkpoint directory would also hold other sessions' staged data.
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.executorEnv.PYTHONPATH", repo_root)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def landing(tmp_path) -> str:
    return str(tmp_path / "landing")


@pytest.fixture
def failing_writes(monkeypatch):
    """Return a context manager that fails a table's overwrites, before or just after the write."""
    original_overwrite = Warehouse._overwrite

    @contextmanager
    def inject_write_failure(target_table, afterwards: bool = False):
        def overwrite_or_fail(warehouse, table, *args):
            if table.name != target_table.name:
                return original_overwrite(warehouse, table, *args)
            if afterwards:
                original_overwrite(warehouse, table, *args)
            raise OSError("disk full")

        with monkeypatch.context() as patch:
            patch.setattr(Warehouse, "_overwrite", overwrite_or_fail)
            yield

    return inject_write_failure


@pytest.fixture
def rows_read(spark, monkeypatch):
    """Return an accumulator that counts the rows scanned from warehouse tables."""
    row_count = spark.sparkContext.accumulator(0)
    original_read = Warehouse.read

    def count_row() -> bool:
        row_count.add(1)
        return True

    def read_and_count(*args):
        return original_read(*args).filter(
            F.udf(count_row, "boolean").asNondeterministic()()
        )

    monkeypatch.setattr(Warehouse, "read", read_and_count)
    return row_count


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)

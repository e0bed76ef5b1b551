"""Shared input/output conventions and helpers for the corpus operators.

A documents table has an integer ``doc_id``, a string ``text`` and any number of other columns.
Operators pack each row into a struct so that their internal column names cannot collide with the
caller's. An output column replaces an input column of the same name.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from viewledger.llm.arrays import chunk_slices
from viewledger.runtime import new_scratch_path, scratch_scope, stage_as_parquet

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Join key for attaching results to input rows. Ids may repeat, so it includes a hash of the text.
DOC_KEY = ["doc_id", "variant"]
DOC_KEY_DDL = "doc_id long, variant binary"
# Sentinel for null ids, chosen so that they sort last.
MAX_DOC_ID = 2**63 - 1

# Applied while materializing a step: clean up its shuffle files on completion, and keep Arrow
# batches small, since both the JVM and Python retain the memory of the largest batch. Neither
# setting affects the results of concurrent actions.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}


def doc_id_or_max() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID))


def doc_key_columns() -> dict[str, Column]:
    text_hash = F.expr("coalesce(unhex(left(sha2(text, 256), 32)), X'')")
    return {"doc_id": doc_id_or_max(), "variant": text_hash}


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text").withColumns(doc_key_columns())


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def word_count(column: str = "text") -> Column:
    return F.regexp_count(text_or_empty(column), F.lit(WORD_PATTERN)).cast("long")


def pack_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Pack each row into a ``row`` struct and add the given derived columns."""
    aliased_cols = (column.alias(name) for name, column in columns.items())
    return rows.select(F.struct("*").alias("row"), *aliased_cols)


def unpack_rows(rows: DataFrame, *output_cols: str) -> DataFrame:
    """Expand the ``row`` struct into top-level columns, followed by ``output_cols``."""
    names = (
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in output_cols
    )
    return rows.select(
        *(F.col("row")[name].alias(name) for name in names), *output_cols
    )


def with_text(rows: DataFrame, text: Column) -> DataFrame:
    """Unpack ``row`` with a new text, updating ``n_chars`` (if present) where the text changed."""
    row = F.col("row")
    schema = rows.schema["row"].dataType
    updates = {"text": text}
    if "n_chars" in schema.names:
        length = F.when(text != row["text"], F.length(text)).otherwise(row["n_chars"])
        updates["n_chars"] = length.cast(schema["n_chars"].dataType)
    return rows.select(
        *(updates.get(name, row[name]).alias(name) for name in schema.names)
    )


def with_computed_columns(
    rows: DataFrame,
    func: Callable[..., Sequence[tuple]],
    ddl: str,
    *input_cols: Column | str,
) -> DataFrame:
    """Apply ``func`` as an Arrow UDF and return ``row`` plus the columns declared in ``ddl``.

    ``func`` receives one Arrow array per input column and returns one tuple per row. Batches are
    split into chunks to limit the amount of text in the first array.
    """
    schema = StructType.fromDDL(ddl)
    arrow_type = to_arrow_type(schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(c[chunk] for c in columns)) for chunk in chunk_slices(columns[0])
        )
        return pa.concat_arrays([pa.array(result, arrow_type) for result in results])

    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it again.
    udf = F.arrow_udf(process_batch, schema).asNondeterministic()
    return rows.select("row", udf(*input_cols).alias("result")).select(
        "row", "result.*"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if it is used inside a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def stored(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``rows`` to shared storage and let Spark clean up the upstream shuffle files."""
    conf = rows.sparkSession.conf
    previous = {name: conf.get(name) for name in _STEP_SETTINGS}
    # Restore only the settings this call changed, so that concurrent steps cannot leak an override.
    overridden = [
        name for name, value in _STEP_SETTINGS.items() if previous[name] != value
    ]
    for name in overridden:
        conf.set(name, _STEP_SETTINGS[name])
    try:
        return stage_as_parquet(rows, path)
    finally:
        for name in overridden:
            conf.set(name, previous[name])


def materialize_steps(
    transform: Callable[[DataFrame], DataFrame], rows: DataFrame
) -> DataFrame:
    """Materialize ``transform(rows)`` and delete any intermediate data it staged."""
    path = new_scratch_path(rows.sparkSession)
    with scratch_scope(rows.sparkSession):
        return stored(transform(rows), path)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value with its class definitions, so that executors need not import them."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def bounded_sample(rows: DataFrame, columns: Sequence[str], limit: int) -> DataFrame:
    """Return a deterministic sample of at most ``limit`` rows, selected by hashing ``columns``."""
    row_hash = F.xxhash64(*columns)
    candidates_df = rows.where(
        F.pmod(row_hash, F.lit(max(rows.count(), 1))) < 2 * limit
    )
    return candidates_df.orderBy(row_hash).limit(limit)

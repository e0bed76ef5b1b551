"""Ranked lexical search: exact integer BM25 using K^2-treaps over the term-document matrix.

The matrix is partitioned by document into *shards*. Each is built in the task that reads its texts,
so indexing needs no shuffle and has no skew by term or source. A shard's rows are its terms by
descending document frequency, its columns are its documents by id, and its values are the impacts:
the document-dependent part of a term's score. The other part, the IDF weight, is applied at query
time.

Queries are broadcast to all shards in blocks of bounded size. The shards are searched in waves of
geometrically increasing size, and each wave's top-k scores are pruning thresholds for the next.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewledger.llm.arrays import ALPHANUMERIC, TextBuffer, chunk_batches
from viewledger.llm.documents import (
    MAX_DOC_ID,
    broadcast_with_code,
    doc_id_or_max,
    stored,
)
from viewledger.llm.treap import TreapSearcher, TopKResults, Treap
from viewledger.operators.groups import top_n_per_group
from viewledger.runtime import new_scratch_path, scratch_scope
from viewledger.sources import folders

# A shard is flushed when it reaches either limit. A document is never split across shards.
SHARD_BYTES = 6 << 20
SHARD_DOCUMENTS = 4096
# Approximate growth factor in shard count from one wave to the next.
WAVE_GROWTH = 16
MAX_WAVES = 4
# Approximate number of query terms per batched treap traversal.
PATHS_AT_ONCE = 1024

_SHARD_DDL = """doc_ids array<long>, terms binary, holders array<int>, height int, maximum int,
                shape binary, row_offsets binary, column_offsets binary, drops binary"""
_HIT_DDL = "query long, score long, doc_id long"
# Each shard is one large row, so the Parquet writer must check the row group size after every row.
_SHARD_FILES = {
    "compression": "zstd",
    "parquet.enable.dictionary": False,
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


@dataclass(frozen=True)
class SearchIndex:
    """A sharded BM25 index stored at ``path``, covering ``n_docs`` documents with at least one term.

    Terms are runs of letters, digits and non-ASCII characters, with A to Z lowercased. A term with
    document frequency df has weight floor(1000 ln((2 n_docs + 2) / (2 df + 1))). Its impact at term
    frequency tf is 10^9 tf div (1000 tf + k1_tenths m), where m is 100 - b_percent, plus b_percent
    times the document's length over the mean length, rounded down.

    A null or empty text has no terms: such a document never matches, and such a query returns no
    results. Texts are never truncated. Every row is a separate document or query, even with
    duplicate ids or rows, and a null ``doc_id`` sorts last. Empty input on either side gives an
    empty result. Only the id and text columns are read, so other column names cannot conflict.
    """

    spark: SparkSession
    path: str
    n_docs: int

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        k1_tenths: int = 8,
        b_percent: int = 90,
    ) -> SearchIndex:
        """Index all documents into a new directory at ``path``, or a scratch path by default."""
        if k1_tenths < 0 or not 0 <= b_percent <= 100:
            raise ValueError(
                "k1_tenths must not be negative, and b_percent must be 0 to 100"
            )
        spark = docs.sparkSession
        path = path or new_scratch_path(spark)
        texts = docs.select(doc_id_or_max().alias("doc_id"), "text")
        stats = texts.select("text").mapInArrow(
            _corpus_stats, "n_docs long, n_terms long"
        )
        n_docs, n_terms = (total or 0 for total in stats.groupBy().sum().first())

        schema = StructType.fromDDL(_SHARD_DDL)
        scorer = _ImpactScorer(n_docs, n_terms, k1_tenths, b_percent)
        shards = texts.mapInArrow(
            partial(_build_shards, scorer, to_arrow_schema(schema)), schema
        )
        shard_hash = F.xxhash64("doc_ids", "holders")
        wave = sum(
            (shard_hash % WAVE_GROWTH**power != 0).cast("int")
            for power in range(1, MAX_WAVES)
        )
        writer = shards.withColumn("wave", wave).write.options(**_SHARD_FILES)
        writer.partitionBy("wave").parquet(f"{path}/shards")
        # Write the summary last so that a partially written index cannot be opened.
        spark.sql(f"SELECT {n_docs}L AS n_docs").write.parquet(f"{path}/summary")
        return cls(spark, path, n_docs)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> SearchIndex:
        return cls(spark, path, spark.read.parquet(f"{path}/summary").first()["n_docs"])

    def search(
        self, items: DataFrame, limit: int = 10, block_bytes: int = 8 << 20
    ) -> DataFrame:
        """Return rank, doc_id and score of the top documents for each (``item_id``, ``text``) row.

        The score is the sum of weight times impact over the query's distinct terms, and must be
        positive. Ties are broken by ascending id. Queries are broadcast in blocks of about
        ``block_bytes``.
        """
        if limit < 1:
            raise ValueError("limit must be at least 1")
        result_path = new_scratch_path(self.spark)
        with scratch_scope(self.spark):
            query_id = F.monotonically_increasing_id().alias("query")
            items = stored(
                items.select(query_id, "item_id", "text").where("text <> ''")
            )
            total_bytes = items.agg(F.sum(F.octet_length("text") + 32)).first()[0] or 0
            n_blocks = math.ceil(total_bytes / block_bytes)
            hits = self._no_hits()
            for block_id in range(n_blocks):
                block = items.where(
                    F.pmod(F.xxhash64("query"), F.lit(n_blocks)) == block_id
                )
                hits = hits.union(
                    self._search_block(block.select("query", "text").toArrow(), limit)
                )
            ranked = _top_hits(hits, limit).join(items, "query")
            doc_id = f"nullif(doc_id, {MAX_DOC_ID}) AS doc_id"
            return stored(
                ranked.selectExpr("item_id", "place AS rank", doc_id, "score"),
                result_path,
            )

    def _shards(self, subdir: str = "") -> DataFrame:
        return self.spark.read.schema(_SHARD_DDL).parquet(
            f"{self.path}/shards/{subdir}"
        )

    def _no_hits(self) -> DataFrame:
        return self.spark.sql(
            "SELECT 0L AS query, 0L AS score, 0L AS doc_id WHERE false"
        )

    def _search_block(self, items: pa.Table, limit: int) -> DataFrame:
        hits = self._no_hits()
        sc = self.spark.sparkContext
        items = items.sort_by("query")
        postings = _Postings.of(items["text"].combine_chunks())
        if not len(postings.terms) or not self.n_docs:
            return hits
        block = _QueryBlock(
            items["query"].to_numpy(), postings, self._weights(postings.terms)
        )
        block_broadcast = broadcast_with_code(self.spark, block)
        names = folders.list_dir(self.spark, f"{self.path}/shards")
        for wave in sorted(name for name in names if name.startswith("wave=")):
            kth_hits = _top_hits(hits, limit).where(F.col("place") == limit).toArrow()
            search_fn = partial(
                _search_shards, block_broadcast, sc.broadcast(kth_hits), limit
            )
            wave_hits = (
                self._shards(wave).drop("holders").mapInArrow(search_fn, _HIT_DDL)
            )
            hits = stored(_top_hits(hits.union(wave_hits), limit).drop("place"))
        return hits

    def _weights(self, terms: pa.Array) -> np.ndarray:
        """Compute each term's IDF weight from its document frequency across all shards."""
        count_fn = partial(_count_holders, self.spark.sparkContext.broadcast(terms))
        counts = (
            self._shards()
            .select("terms", "holders")
            .mapInArrow(count_fn, "term long, df long")
        )
        doc_freqs = counts.groupBy("term").agg(F.sum("df").alias("df")).toArrow()
        weights = np.zeros(len(terms), np.int64)
        weights[doc_freqs["term"].to_numpy()] = [
            math.floor(1000 * math.log((2 * self.n_docs + 2) / (2 * doc_freq + 1)))
            for doc_freq in doc_freqs["df"].to_pylist()
        ]
        return weights


class _ImpactScorer(NamedTuple):
    n_docs: int
    n_terms: int
    k1_tenths: int
    b_percent: int

    def of(self, postings: _Postings) -> np.ndarray:
        lengths = np.bincount(postings.text, postings.count).astype(np.int64).tolist()
        b = self.b_percent
        m = np.array(
            [100 - b + b * length * self.n_docs // self.n_terms for length in lengths]
        )
        return (
            10**9
            * postings.count
            // (1000 * postings.count + self.k1_tenths * m[postings.text])
        )


class _Postings(NamedTuple):
    """A vocabulary of ``terms`` and the term frequency of each (``text``, ``term``) index pair."""

    terms: pa.Array
    text: np.ndarray
    term: np.ndarray
    count: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> _Postings:
        texts = TextBuffer.of(column, lower=True)
        text_indices, words = texts.word_strings(ALPHANUMERIC)
        encoded = words.dictionary_encode()
        pairs, counts = np.unique(
            text_indices << 32 | encoded.indices.to_numpy(), return_counts=True
        )
        return cls(encoded.dictionary, pairs >> 32, pairs & 0xFFFFFFFF, counts)


class _QueryBlock(NamedTuple):
    """A block of queries sorted by id, with their postings and the weight of each distinct term."""

    numbers: np.ndarray
    postings: _Postings
    weights: np.ndarray

    def groups(self) -> list[slice]:
        """Split the postings at query boundaries into slices of about ``PATHS_AT_ONCE``."""
        queries = self.postings.text
        starts = np.unique(np.searchsorted(queries, queries[::PATHS_AT_ONCE])).tolist()
        return [
            slice(start, end) for start, end in zip(starts, [*starts[1:], len(queries)])
        ]


def _top_hits(hits: DataFrame, limit: int) -> DataFrame:
    return top_n_per_group(hits, ["query"], [F.desc("score"), "doc_id"], limit)


def _corpus_stats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n_docs = n_terms = 0
    for batch in chunk_batches(batches):
        doc_indices = TextBuffer.of(batch["text"]).words(ALPHANUMERIC).owner
        n_docs += np.count_nonzero(np.diff(doc_indices, prepend=-1))
        n_terms += len(doc_indices)
    yield pa.record_batch({"n_docs": [n_docs], "n_terms": [n_terms]})


def _build_shards(
    impacts: _ImpactScorer, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in _rebatch_to_shard_size(batches):
        docs = docs.sort_by("doc_id")
        postings = _Postings.of(docs["text"])
        if len(postings.terms):
            doc_freqs = np.bincount(postings.term)
            term_order = np.argsort(-doc_freqs, kind="stable")
            rows = np.argsort(term_order)[postings.term]
            shard = {
                "doc_ids": docs["doc_id"].to_numpy(),
                "terms": b" ".join(postings.terms.take(term_order).to_pylist()),
                "holders": doc_freqs[term_order].astype(np.int32),
                **Treap.of(rows, postings.text, impacts.of(postings))._asdict(),
            }
            yield pa.RecordBatch.from_pylist([shard], schema)


def _rebatch_to_shard_size(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for chunk in chunk_batches(batches):
        while len(chunk):
            capacity = SHARD_DOCUMENTS - sum(map(len, buffer))
            buffer.append(chunk[:capacity])
            if (
                len(chunk) >= capacity
                or sum(part["text"].nbytes for part in buffer) >= SHARD_BYTES
            ):
                yield pa.concat_batches(buffer)
                buffer = []
            chunk = chunk[capacity:]
    if buffer:
        yield pa.concat_batches(buffer)


def _iter_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (shard for batch in batches for shard in batch.to_struct_array())


def _lookup_term_rows(terms: pa.Array, shard: pa.StructScalar) -> np.ndarray:
    """Return each term's row index in the shard, or -1 if the term is absent."""
    shard_terms = pc.split_pattern(shard["terms"], b" ").values
    return pc.index_in(terms, shard_terms.cast(terms.type)).fill_null(-1).to_numpy()


def _count_holders(
    terms: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    doc_freqs = np.zeros(len(terms.value), np.int64)
    for shard in _iter_shards(batches):
        rows = _lookup_term_rows(terms.value, shard)
        doc_freqs += np.where(rows >= 0, shard["holders"].values.to_numpy()[rows], 0)
    term_ids = np.flatnonzero(doc_freqs)
    yield pa.record_batch({"term": term_ids, "df": doc_freqs[term_ids]})


def _search_shards(
    sent: Broadcast,
    last_leaders: Broadcast,
    limit: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top-k hits in these shards that outrank its k-th hit from earlier waves."""
    block, kth_hits = sent.value, last_leaders.value
    queries = block.postings.text
    terms = block.postings.term
    thresholds = np.zeros(len(block.numbers), np.int64)
    threshold_ids = np.full(len(block.numbers), np.iinfo(np.int64).min)
    idx = np.searchsorted(block.numbers, kth_hits["query"].to_numpy())
    thresholds[idx], threshold_ids[idx] = (
        kth_hits["score"].to_numpy(),
        kth_hits["doc_id"].to_numpy(),
    )

    groups = []
    for group in block.groups():
        bounds = slice(queries[group.start], queries[group.stop - 1] + 1)
        groups.append(
            (
                group,
                bounds.start,
                TopKResults(limit, thresholds[bounds], threshold_ids[bounds]),
            )
        )
    for shard in _iter_shards(batches):
        treap = Treap(*(shard[name].as_py() for name in Treap._fields))
        searcher = TreapSearcher(treap, shard["doc_ids"].values.to_numpy())
        rows = _lookup_term_rows(block.postings.terms, shard)
        for group, offset, top_k in groups:
            is_scored = (rows[terms[group]] >= 0) & (block.weights[terms[group]] > 0)
            query_indices = queries[group][is_scored]
            term_ids = terms[group][is_scored]
            searcher.search(
                query_indices - offset, rows[term_ids], block.weights[term_ids], top_k
            )
    for _, offset, top_k in groups:
        columns = [block.numbers[offset + top_k.queries], top_k.scores, top_k.doc_ids]
        yield pa.record_batch(columns, ["query", "score", "doc_id"])

"""Prefilter text for exact substring deduplication, and map the results back to documents.

Fingerprints of short spans, called *anchors* (``marks``), are counted across the corpus. Text that
contains a unique anchor cannot be a duplicate, and the rest is extracted as candidate *segments*.
A hash collision only makes a segment longer. Identical segments are deduplicated before the search.

A span is packed into one long, with its start in the high 32 bits and its end in the low 32 bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.llm.arrays import (
    Spans,
    TextBuffer,
    split_buffer,
    run_start_mask,
    chunk_batches,
    mix64,
    merge_ranges,
    rebatch_by_key,
)
from viewledger.llm.documents import (
    DOC_KEY,
    DOC_KEY_DDL,
    doc_id_or_max,
    doc_key_columns,
    pack_rows,
    stored,
)

REMOVED_DDL = "removed array<struct<start: int, end: int>>"

# Anchors are counted in hash buckets, each covering at most this much text. The minimum bucket
# count keeps tasks balanced even for a small corpus.
BUCKET_BYTES = 4 << 20
MIN_BUCKETS = 4096
# Number of anchors a task sorts per batch. Those in the same bucket are shuffled as a single row.
MARKS_AT_ONCE = 250_000

# Fields: fingerprint, row hash, index within the row, and whether it is a known duplicate.
_ANCHOR_DTYPE = np.dtype(
    [("key", "<u8"), ("row", "<u8"), ("number", "<i4"), ("recurs", "?")]
)

# Maps a batch of texts to spans and a 64-bit key for each span.
KeyedSpansFn = Callable[[TextBuffer], tuple[Spans, np.ndarray]]
# Maps a batch of texts, their anchors and a mask of repeated anchors to candidate segments.
SpanExpansionFn = Callable[[TextBuffer, Spans, np.ndarray], Spans]


@dataclass(frozen=True)
class Segments:
    """The ``distinct`` candidate segments of a corpus and all their occurrences (``places``).

    Each distinct segment has an id (``stretch``), its ``text``, an occurrence count (``copies``)
    and its minimum ``doc_id``. ``corpus_bytes`` is the total size of the corpus text.
    """

    distinct: DataFrame
    places: DataFrame
    corpus_bytes: int

    @classmethod
    def of(
        cls, docs: DataFrame, mark: KeyedSpansFn, widen: SpanExpansionFn
    ) -> Segments:
        # Rows with colliding hashes share their repeated anchors, which cannot hide a duplicate.
        texts = docs.select(doc_id_or_max().alias("doc_id"), "text")
        texts = texts.withColumn("row", F.xxhash64("doc_id", "text"))
        corpus_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        with_anchors = texts.join(
            _find_repeated_anchors(texts, mark, corpus_bytes), "row", "left"
        )
        extract_fn = partial(_extract_segments, mark, widen)
        ddl = f"{DOC_KEY_DDL}, start long, text binary"
        occurrences = with_anchors.withColumns(doc_key_columns()).mapInArrow(
            extract_fn, ddl
        )
        occurrences = stored(
            occurrences.withColumn("digest", F.unhex(F.sha2("text", 256)))
        )
        distinct = occurrences.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            F.first("text").alias("text"),
        )
        distinct = stored(
            distinct.withColumn("stretch", F.monotonically_increasing_id())
        )
        return cls(distinct, occurrences, corpus_bytes)

    def in_documents(self, matches: DataFrame) -> DataFrame:
        """Convert the ``spans`` of each segment (``stretch``) to per-document ``spans``.

        A segment that also occurs in a document with a smaller id becomes one span covering it all.
        """
        sizes = self.distinct.selectExpr(
            "stretch", "digest", "doc_id", "length(text) AS size"
        )
        segment_spans = sizes.join(matches, "stretch", "left").selectExpr(
            "digest", "spans", "doc_id AS first_id", "array(bigint(size)) AS whole"
        )
        return (
            self.places.join(segment_spans, "digest")
            .selectExpr(
                *DOC_KEY,
                "start",
                "explode(IF(doc_id > first_id, whole, spans)) AS span",
            )
            .groupBy(*DOC_KEY)
            .agg(F.expr("collect_set(span + shiftleft(start, 32) + start) AS spans"))
        )


def pack_spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return starts << 32 | ends


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Pack each document into a ``row`` struct and left join its ``spans``."""
    return pack_rows(docs, **doc_key_columns()).join(spans, DOC_KEY, "left")


def merge_spans(spans: pa.ListScalar) -> list[tuple[int, int]]:
    """Unpack one document's spans and merge those that overlap or are adjacent."""
    if not spans.is_valid:
        return []
    packed_spans = spans.values.to_numpy()
    starts, ends = merge_ranges(packed_spans >> 32, packed_spans & 0xFFFFFFFF)
    return list(zip(starts.tolist(), ends.tolist()))


def remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    offsets = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2]))


def _find_repeated_anchors(
    texts: DataFrame, mark: KeyedSpansFn, corpus_bytes: int
) -> DataFrame:
    """Return, per ``row``, the indices (``numbers``) of anchors whose key repeats in the corpus."""
    emit_fn = partial(
        _emit_anchors, mark, max(corpus_bytes // BUCKET_BYTES, MIN_BUCKETS)
    )
    # Sort the texts so that the shuffle output is deterministic if a task is retried.
    anchors = texts.select("row", "text").sortWithinPartitions("row", "text")
    anchors = anchors.mapInArrow(emit_fn, "bucket long, marks binary")
    repeated = anchors.repartition("bucket").sortWithinPartitions("bucket")
    repeated = repeated.mapInArrow(_count_anchors, "row long, number int")
    # Each task has few anchors per row, so map-side aggregation would not reduce the shuffle.
    grouped = repeated.repartition("row").groupBy("row")
    return stored(grouped.agg(F.collect_set("number").alias("numbers")))


def _emit_anchors(
    mark: KeyedSpansFn, buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in chunk_batches(batches):
        spans, keys = mark(TextBuffer.of(batch["text"]))
        buffer.append(anchors := np.zeros(len(keys), _ANCHOR_DTYPE))
        anchors["key"], anchors["row"] = keys, batch["row"].to_numpy()[spans.owner]
        anchors["number"] = (
            np.arange(len(keys)) - _anchor_offsets(spans, len(batch))[spans.owner]
        )
        if sum(map(len, buffer)) >= MARKS_AT_ONCE:
            yield _bucket_anchors(np.concatenate(buffer), buckets)
            buffer = []
    if buffer:
        yield _bucket_anchors(np.concatenate(buffer), buckets)


def _bucket_anchors(marks: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Assign one anchor per key to that key's bucket, and rehash the rest across all buckets.

    This avoids skew from hot keys. Identical anchors from duplicate rows are emitted only once.
    """
    marks = _flag_duplicate_keys(marks)
    dupes = np.flatnonzero(~run_start_mask(marks["key"]))
    marks["key"][dupes] = mix64(
        marks["row"][dupes] + marks["number"][dupes].astype(np.uint64)
    )
    marks = marks.take(np.argsort(marks["key"]))
    marks = marks.compress(
        np.any([run_start_mask(marks[field]) for field in _ANCHOR_DTYPE.names], axis=0)
    )
    bucket_ids = (marks["key"] // np.uint64(2**64 // buckets)).astype(np.int64)
    bucket_starts = np.flatnonzero(run_start_mask(bucket_ids))
    sizes = np.diff(bucket_starts, append=len(marks)) * _ANCHOR_DTYPE.itemsize
    payloads = split_buffer(marks.tobytes(), sizes)
    return pa.record_batch({"bucket": bucket_ids[bucket_starts], "marks": payloads})


def _count_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(
        batches, "bucket", MARKS_AT_ONCE * _ANCHOR_DTYPE.itemsize
    ):
        anchors = _flag_duplicate_keys(
            np.frombuffer(b"".join(batch["marks"].to_pylist()), _ANCHOR_DTYPE)
        )
        row_hashes, indices = (
            anchors[field][anchors["recurs"]] for field in ("row", "number")
        )
        yield pa.record_batch({"row": row_hashes.view(np.int64), "number": indices})


def _flag_duplicate_keys(marks: np.ndarray) -> np.ndarray:
    marks = marks.take(np.argsort(marks["key"]))
    dupes = np.flatnonzero(~run_start_mask(marks["key"]))
    marks["recurs"][dupes] = marks["recurs"][dupes - 1] = True
    return marks


def _anchor_offsets(marks: Spans, texts: int) -> np.ndarray:
    """Return the index of each text's first anchor, followed by the total anchor count."""
    return np.searchsorted(marks.owner, np.arange(texts + 1))


def _extract_segments(
    mark: KeyedSpansFn, widen: SpanExpansionFn, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        texts = TextBuffer.of(batch["text"])
        anchors = mark(texts)[0]
        offsets = _anchor_offsets(anchors, len(texts))
        text_indices = batch["numbers"].value_parent_indices().to_numpy()
        anchor_indices = offsets[text_indices] + batch["numbers"].flatten().to_numpy()
        is_repeated = np.zeros(len(anchors.owner), np.bool_)
        is_repeated[anchor_indices[anchor_indices < offsets[text_indices + 1]]] = True
        segments = widen(texts, anchors, is_repeated)
        yield (
            batch.select(DOC_KEY)
            .take(segments.owner)
            .append_column(
                "start", pa.array(segments.starts - texts.starts[segments.owner])
            )
            .append_column("text", texts.slices(segments))
        )

"""Find repeats of earlier text by partitioning segment suffixes into task-sized groups.

Suffixes overlap, so shuffling them costs many times the size of the text, and they are pruned
first. ``colocate_similar_segments`` puts similar segments in the same partition,
``find_local_repeats`` resolves the duplicates among them, and ``filter_by_shared_fingerprint``
keeps only the remaining suffixes that may have a duplicate elsewhere.

``find_hot_keys`` then detects skewed groups that must be split further, and ``find_repeated_spans``
shuffles the suffixes to their groups, where they are compared byte by byte.

These steps operate on *parts*: rows holding the ``text`` of one ``span`` of a segment, whose ID is
in the ``stretch`` column.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewledger.llm.arrays import (
    Spans,
    TextBuffer,
    isin_sorted,
    factorize,
    chunk_batches,
    mix64,
    merge_ranges,
)
from viewledger.llm.documents import stored
from viewledger.llm.stretches import KeyedSpansFn, pack_spans
from viewledger.operators.frames import union_by_name

# Number of suffixes a task merges or compares at a time, unless a single group is larger.
SUFFIXES_AT_ONCE = 50_000
# Hot keys are stored modulo this value, which caps the array sent to every task at 32 MB.
# A key that collides with a hot key is also split, which is harmless.
MAX_CROWDED_KEYS = 1 << 22
# Groups up to this size are never worth splitting.
SMALL_GROUP_SIZE = 1_000
# Maximum suffix bytes to shuffle in one wave (shuffle pass), per byte of the corpus.
WAVE_SIZE_FACTOR = 1.5

_LOCATION_COLUMNS = ["stretch", "span"]
_PART_DDL = "stretch long, doc_id long, span long, text binary"
_SUFFIX_DDL = f"{_PART_DDL}, key long, echoes array<long>"


def colocate_similar_segments(segments: DataFrame, hash_fn: KeyedSpansFn) -> DataFrame:
    """Return one part per segment, clustered by minimum hash, which similar segments tend to share.

    Very large clusters are split across several partitions.
    """

    def add_min_hash(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            spans, hashes = hash_fn(TextBuffer.of(batch["text"]))
            min_hashes = np.full(len(batch), np.iinfo(np.uint64).max, np.uint64)
            np.minimum.at(min_hashes, spans.owner, hashes)
            yield _with_keys(batch, min_hashes)

    parts = segments.selectExpr(
        "stretch", "doc_id", "bigint(length(text)) AS span", "text"
    )
    keyed = parts.mapInArrow(add_min_hash, f"{_PART_DDL}, key long")
    return keyed.hint("rebalance", "key").sortWithinPartitions("key").drop("key")


def find_local_repeats(
    parts: DataFrame,
    suffix_fn: KeyedSpansFn,
    compare_fn: Callable[[pa.RecordBatch], pa.RecordBatch],
) -> tuple[DataFrame, DataFrame]:
    """Return the spans that ``compare_fn`` finds repeated within a batch, and the unresolved parts.

    The earliest document's suffix always stays unresolved, so that it can still be compared with
    suffixes from other batches.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            texts = TextBuffer.of(batch["text"])
            suffixes, keys = suffix_fn(texts)
            is_repeat = np.zeros(len(keys), np.bool_)
            for chunk in np.array_split(
                np.argsort(keys), len(keys) // SUFFIXES_AT_ONCE + 1
            ):
                rows = _with_keys(_cut(batch, texts, suffixes.take(chunk)), keys[chunk])
                # Identical suffixes within a segment get the same result, so compare only one.
                dedup_keys = factorize(rows["text"]) << 32 | suffixes.owner[chunk]
                _, first_idx, group_ids = np.unique(
                    dedup_keys, return_index=True, return_inverse=True
                )
                repeats = compare_fn(
                    rows.append_column("copy", pa.array(group_ids)).take(first_idx)
                )
                is_repeat[chunk] = np.isin(group_ids, repeats["copy"].to_numpy())
            yield _span_rows_without_text(batch, texts, suffixes.runs(is_repeat))
            yield _cut(batch, texts, suffixes.runs(~is_repeat))

    compared = parts.mapInArrow(deduplicate_batches, _PART_DDL)
    compared = stored(compared.withColumn("part", F.monotonically_increasing_id()))
    return compared.filter("text IS NULL").select(*_LOCATION_COLUMNS), compared.filter(
        "text IS NOT NULL"
    )


def filter_by_shared_fingerprint(
    parts: DataFrame, fingerprint_fn: KeyedSpansFn, waves: int
) -> DataFrame:
    """Trim unresolved parts to the suffixes that share a fingerprint with another suffix."""

    def emit_fingerprints(
        batches: Iterable[pa.RecordBatch], wave: int
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            suffixes, keys = fingerprint_fn(TextBuffer.of(batch["text"]))
            rows = _with_keys(batch.select(["part"]).take(suffixes.owner), keys)
            first_idx = np.unique(
                suffixes.owner << 32 | factorize(rows["key"]), return_index=True
            )[1]
            yield rows.take(first_idx[keys[first_idx] % waves == wave])

    def trim_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            texts = TextBuffer.of(batch["text"])
            suffixes, keys = fingerprint_fn(texts)
            is_shared = isin_sorted(
                keys.view(np.int64), np.sort(batch["keys"].flatten().to_numpy())
            )
            yield _cut(batch, texts, suffixes.runs(is_shared))

    def run_wave(wave: int) -> DataFrame:
        texts = parts.select("part", "text")
        fingerprints = texts.mapInArrow(
            lambda batches: emit_fingerprints(batches, wave), "part long, key long"
        )
        counted = fingerprints.withColumn(
            "holders", F.count("*").over(Window.partitionBy("key"))
        )
        return stored(counted.filter("holders > 1").drop("holders"))

    # Each task holds few keys per part, so map-side aggregation would not reduce the shuffle.
    shared_keys = (
        union_by_name(map(run_wave, range(waves))).repartition("part").groupBy("part")
    )
    candidates = parts.join(
        shared_keys.agg(F.collect_list("key").alias("keys")), "part"
    )
    return stored(candidates.mapInArrow(trim_parts, _PART_DDL))


def max_group_size(
    rows: DataFrame, suffixes: int, group_size: int, waves: int = 1
) -> int:
    """Return the suffix limit per key: one task's share of a wave, capped at ``group_size``."""
    num_tasks = waves * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(group_size, max(suffixes // num_tasks, SMALL_GROUP_SIZE))


def find_hot_keys(
    segments: DataFrame, key_fn: Callable[[TextBuffer], np.ndarray], limit: float
) -> np.ndarray:
    """Return the keys with more than ``limit`` suffixes, in the format ``is_hot_key`` expects."""

    def count_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            keys, counts = np.unique(
                key_fn(TextBuffer.of(batch["text"])), return_counts=True
            )
            yield pa.record_batch({"key": keys.view(np.int64), "suffixes": counts})

    counts = segments.select("text").mapInArrow(count_keys, "key long, suffixes long")
    hot_keys = (
        counts.groupBy("key")
        .agg(F.sum("suffixes").alias("n"))
        .filter(F.col("n") > limit)
    )
    buckets = hot_keys.select(
        F.pmod("key", F.lit(MAX_CROWDED_KEYS)).alias("key")
    ).distinct()
    return np.sort(stored(buckets).toArrow()["key"].to_numpy())


def is_hot_key(keys: np.ndarray, crowded: np.ndarray) -> np.ndarray:
    return isin_sorted(keys.view(np.int64) % MAX_CROWDED_KEYS, crowded)


def wave_count(parts: DataFrame, amplification: float, corpus_bytes: int) -> int:
    """Return the number of waves needed to shuffle ``amplification`` bytes per byte of ``parts``."""
    candidate_bytes = parts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    return math.ceil(
        amplification
        * candidate_bytes
        / (WAVE_SIZE_FACTOR * max(corpus_bytes, 1 << 20))
    )


def find_repeated_spans(
    parts: DataFrame,
    suffix_fn: KeyedSpansFn,
    compare_fn: Callable[[pa.RecordBatch], pa.RecordBatch],
    waves: int,
    known_spans: DataFrame,
) -> DataFrame:
    """Return each segment's repeated ``spans``, merged with ``known_spans``.

    ``compare_fn`` finds the repeats within complete key groups. Identical suffixes seen together
    before that step are deduplicated early, and only the earliest document's is forwarded. Its other
    occurrences in the same segment are carried in the ``echoes`` column and get the same result.
    Groups are processed in ``waves`` to bound the disk space used by shuffle files.
    """

    def emit_suffixes(
        batches: Iterable[pa.RecordBatch], wave: int
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            texts = TextBuffer.of(batch["text"])
            suffixes, keys = suffix_fn(texts)
            wave_idx = np.flatnonzero(keys % waves == wave)
            wave_idx = wave_idx[np.argsort(keys[wave_idx])]
            is_repeat = np.zeros(len(keys), np.bool_)
            for chunk in np.array_split(
                wave_idx, len(wave_idx) // SUFFIXES_AT_ONCE + 1
            ):
                rows = _cut(batch, texts, suffixes.take(chunk))
                text_ids = factorize(rows["text"])
                is_repeat[chunk] = is_dup = occurs_in_earlier_document(
                    text_ids, rows["doc_id"].to_numpy()
                )
                yield _with_echoes(
                    _with_keys(rows, keys[chunk]).filter(~is_dup), text_ids[~is_dup]
                )
            starts, ends = merge_ranges(
                suffixes.starts[is_repeat], suffixes.ends[is_repeat]
            )
            rows = _span_rows_without_text(
                batch, texts, Spans(texts.owners(starts), starts, ends)
            )
            yield _with_echoes(
                _with_keys(rows, _salted_keys(rows)), np.arange(len(rows))
            )

    def compare_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered, num_new_rows = [], 0
        for batch in batches:
            yield _explode_locations(batch.filter(batch["text"].is_null()))
            buffered.append(batch.filter(batch["text"].is_valid()))
            num_new_rows += len(buffered[-1])
            if num_new_rows >= SUFFIXES_AT_ONCE:
                rows = pa.concat_batches(buffered)
                keys = rows["key"].to_numpy()
                last_group_start = int(np.searchsorted(keys, keys[-1]))
                if last_group_start:
                    yield _explode_locations(compare_fn(rows[:last_group_start]))
                tail = rows[last_group_start:]
                is_dup = occurs_in_earlier_document(
                    factorize(tail["text"]), tail["doc_id"].to_numpy()
                )
                yield _explode_locations(tail.filter(is_dup))
                buffered, num_new_rows = [tail.filter(~is_dup)], 0
        if any(map(len, buffered)):
            yield _explode_locations(compare_fn(pa.concat_batches(buffered)))

    def run_wave(wave: int) -> DataFrame:
        texts = parts.select("stretch", "doc_id", "span", "text")
        suffixes = texts.mapInArrow(
            lambda batches: emit_suffixes(batches, wave), _SUFFIX_DDL
        )
        grouped = suffixes.repartition("key").sortWithinPartitions("key")
        return stored(grouped.mapInArrow(compare_groups, "stretch long, span long"))

    repeats = union_by_name([known_spans, *map(run_wave, range(waves))])
    # Each task holds few spans per segment, so map-side aggregation would not reduce the shuffle.
    spans = repeats.repartition("stretch").sortWithinPartitions("stretch")
    merged = spans.mapInArrow(_merge_overlapping_spans, "stretch long, span long")
    return merged.groupBy("stretch").agg(F.collect_list("span").alias("spans"))


def occurs_in_earlier_document(
    group_ids: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    """Return a mask of the rows whose group also contains a row with a smaller document ID."""
    min_doc_ids = np.full(group_ids.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return doc_ids > min_doc_ids[group_ids]


def _span_rows(
    batch: pa.RecordBatch, texts: TextBuffer, spans: Spans
) -> pa.RecordBatch:
    base_offsets = (texts.starts - (batch["span"].to_numpy() >> 32))[spans.owner]
    packed_spans = pa.array(
        pack_spans(spans.starts - base_offsets, spans.ends - base_offsets)
    )
    return (
        batch.select(["stretch", "doc_id"])
        .take(spans.owner)
        .append_column("span", packed_spans)
    )


def _cut(batch: pa.RecordBatch, texts: TextBuffer, spans: Spans) -> pa.RecordBatch:
    return _span_rows(batch, texts, spans).append_column("text", texts.slices(spans))


def _span_rows_without_text(
    batch: pa.RecordBatch, texts: TextBuffer, spans: Spans
) -> pa.RecordBatch:
    rows = _span_rows(batch, texts, spans)
    return rows.append_column("text", pa.nulls(len(rows), pa.binary()))


def _with_echoes(rows: pa.RecordBatch, copy_of: np.ndarray) -> pa.RecordBatch:
    """Deduplicate suffixes within each segment, collecting the duplicates' spans in ``echoes``."""
    dedup_keys = copy_of << 32 | factorize(rows["stretch"])
    order = np.argsort(dedup_keys)
    is_first = np.diff(dedup_keys[order], prepend=-1) > 0
    offsets = np.append(np.cumsum(~is_first)[is_first], np.count_nonzero(~is_first))
    spans = rows["span"].take(order[~is_first])
    null_mask = pa.array(np.diff(offsets) == 0)
    duplicate_spans = pa.ListArray.from_arrays(
        offsets.astype(np.int32), spans, mask=null_mask
    )
    return rows.take(order[is_first]).append_column("echoes", duplicate_spans)


def _explode_locations(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Return one row for each input row's span and one for each duplicate span in ``echoes``."""
    locations = rows.select(_LOCATION_COLUMNS)
    exploded = locations.take(rows["echoes"].value_parent_indices())
    return pa.concat_batches(
        [
            locations,
            exploded.set_column(1, locations.field(1), rows["echoes"].flatten()),
        ]
    )


def _merge_overlapping_spans(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        segment_ids, segment_idx = np.unique(
            batch["stretch"].to_numpy(), return_inverse=True
        )
        spans = batch["span"].to_numpy()
        base_offsets = segment_idx << 32
        starts, ends = merge_ranges(
            base_offsets | spans >> 32, base_offsets | spans & 0xFFFFFFFF
        )
        spans = pack_spans(starts & 0xFFFFFFFF, ends & 0xFFFFFFFF)
        yield pa.record_batch([segment_ids[starts >> 32], spans], _LOCATION_COLUMNS)


def _salted_keys(rows: pa.RecordBatch) -> np.ndarray:
    """Return evenly distributed shuffle keys for rows that do not need to be colocated."""
    return mix64(
        mix64(rows["stretch"].to_numpy()) + rows["span"].to_numpy().view(np.uint64)
    )


def _with_keys(rows: pa.RecordBatch, keys: np.ndarray) -> pa.RecordBatch:
    return rows.append_column("key", pa.array(keys.view(np.int64)))

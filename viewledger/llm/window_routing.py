"""Join a corpus with a benchmark that is too large to broadcast.

The benchmark stays on the executors, split into *shards*. Only a Bloom filter of its windows (word
n-grams) is broadcast, to select the runs of corpus words that may contain one. A join on the window
hashes then routes each run to the matching shards. The filter can produce false positives, but
never false negatives.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F

from viewledger.llm.arrays import (
    ALPHANUMERIC,
    Spans,
    TextBuffer,
    ngram_hashes,
    chunk_batches,
    merge_ranges,
)
from viewledger.llm.documents import (
    DOC_KEY,
    DOC_KEY_DDL,
    broadcast_with_code,
    select_keyed_texts,
    stored,
)

# One 64-bit cell per two windows, capped at 32 MB. Past the cap, the false positive rate rises.
MAX_FILTER_CELLS = 1 << 22
# Each shard is salted into lanes so that a task processes about this many bytes of runs.
RUN_BYTES_PER_LANE = 8 << 20

# Offsets of the six-bit hash fields. Each field selects one bit to set in the window's cell.
_BIT_FIELDS = (40, 46, 52, 58)


class WindowBloomFilter(NamedTuple):
    """A Bloom filter of window hashes, with the distinct window ``sizes`` in words."""

    cells: np.ndarray
    sizes: list[int]

    @classmethod
    def of(cls, windows: DataFrame) -> WindowBloomFilter:
        count, sizes = windows.agg(F.count("*"), F.collect_set("size")).first()
        cells = np.zeros(min(count // 2 + 1, MAX_FILTER_CELLS), np.int64)
        mask_sql = " | ".join(
            f"shiftleft(1L, int(key >> {offset} & 63))" for offset in _BIT_FIELDS
        )
        cell_masks = windows.groupBy(F.pmod("key", F.lit(len(cells)))).agg(
            F.expr(f"bit_or({mask_sql})")
        )
        indices, values = (column.to_numpy() for column in cell_masks.toArrow().columns)
        cells[indices] = values
        return cls(cells, sorted(sizes))

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        cells = self.cells[keys % len(self.cells)]
        return np.all(
            [cells >> (keys >> offset & 63) & 1 for offset in _BIT_FIELDS], axis=0
        )


def cogroup_items_with_runs(
    items: DataFrame, docs: DataFrame, num_shards: int, window: int
) -> PandasCogroupedOps:
    """Cogroup each shard's items with the runs that cover every occurrence of its windows.

    Items have an ``item_id`` and ``text``. Runs have their document key, their ``first_word``
    offset in the document, and their ``text``.
    """
    items = stored(
        items.distinct().withColumn("shard", F.pmod(F.xxhash64("*"), F.lit(num_shards)))
    )
    windows = items.mapInArrow(
        partial(_item_windows, window), "shard long, size int, key long"
    )
    windows = stored(windows.distinct())
    bloom_filter = broadcast_with_code(
        items.sparkSession, WindowBloomFilter.of(windows)
    )
    run_schema = f"{DOC_KEY_DDL}, first_word long, text binary, keys array<long>"
    runs = select_keyed_texts(docs).mapInArrow(
        partial(_candidate_runs, bloom_filter), run_schema
    )
    runs = stored(runs.withColumn("run", F.monotonically_increasing_id()))

    matches = runs.select("run", F.explode("keys").alias("key")).join(windows, "key")
    routed = stored(
        runs.drop("keys").join(matches.select("run", "shard").distinct(), "run")
    )
    lanes = F.expr(f"sum(length(text) + 64) DIV {RUN_BYTES_PER_LANE} + 1 AS lanes")
    lanes = stored(routed.groupBy("shard").agg(lanes))
    routed = routed.join(lanes, "shard").selectExpr(
        "*", "pmod(xxhash64(run), lanes) AS lane"
    )
    items = items.join(lanes, "shard").selectExpr(
        "*", "explode(sequence(0L, lanes - 1)) AS lane"
    )
    items, routed = (
        df.drop("lanes").groupBy("shard", "lane") for df in (items, routed)
    )
    return items.cogroup(routed)


def _item_windows(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        texts = TextBuffer.of(batch["text"], lower=True)
        words = texts.words(ALPHANUMERIC)
        hashes = texts.hashes(words)
        sizes = np.minimum(np.bincount(words.owner), window)
        for size in np.unique(sizes[sizes > 0]).tolist():
            starts = words.run_starts(size)
            starts = starts[sizes[words.owner[starts]] == size]
            yield pa.record_batch(
                {
                    "shard": batch["shard"].take(words.owner[starts]),
                    "size": np.full(len(starts), size, np.int32),
                    "key": ngram_hashes(hashes, size)[starts].view(np.int64),
                }
            )


def _candidate_runs(
    known: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        texts = TextBuffer.of(batch["text"], lower=True)
        words = texts.words(ALPHANUMERIC)
        hashes = texts.hashes(words)
        candidates = [np.empty((3, 0), np.int64)]
        for size in known.value.sizes:
            starts = words.run_starts(size)
            keys = ngram_hashes(hashes, size)[starts].view(np.int64)
            is_hit = known.value.may_hold(keys)
            candidates.append(
                np.stack([starts[is_hit], starts[is_hit] + size - 1, keys[is_hit]])
            )
        starts, ends, keys = np.hstack(candidates)

        run_starts, run_ends = merge_ranges(starts, ends)
        runs = Spans(
            words.owner[run_starts], words.starts[run_starts], words.ends[run_ends]
        )
        key_offsets = np.append(
            np.searchsorted(np.sort(starts), run_starts), len(keys)
        ).astype(np.int32)
        word_offsets = run_starts - np.searchsorted(words.owner, runs.owner)
        yield (
            batch.select(DOC_KEY)
            .take(runs.owner)
            .append_column("first_word", pa.array(word_offsets))
            .append_column("text", texts.slices(runs))
            .append_column(
                "keys", pa.ListArray.from_arrays(key_offsets, keys[np.argsort(starts)])
            )
        )

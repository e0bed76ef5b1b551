"""Prefix-free parsing: encode texts as sequences of ranks into a sorted phrase dictionary.

Based on Boucher et al. (2019), "Prefix-free parsing for building big BWTs". A rolling hash selects
*triggers*, and a *phrase* runs from one trigger through the next. Phrase boundaries are
content-defined, so identical text is split the same way at any offset and repetitive texts produce
a small dictionary.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.llm.arrays import (
    GOLDEN_RATIO_64,
    Spans,
    TextBuffer,
    split_buffer,
    run_start_mask,
    enumerate_counts,
    chunk_batches,
    rebatch_by_key,
)
from viewledger.llm.documents import stored
from viewledger.llm.numbering import materialize_with_ordered_ids

TRIGGER_BYTES = 8
# Per-task batch sizes: how many parse bytes and how many suffixes are expanded at a time.
PARSE_BYTES_AT_ONCE = 4 << 20
SUFFIXES_AT_ONCE = 20_000

# Columns that identify a parse suffix, truncated to the window length.
SUFFIX_COLUMNS = ("core", "last", "head", "skip", "windows", "reach")

_PHRASE_DDL = "stretch long, copies long, start long, phrase binary"
_SUFFIX_DDL = """core binary, last long, head long, skip int, windows int, reach int,
                 copies long, stretch long, start long, most_alike long"""


@dataclass(frozen=True)
class PrefixFreeParse:
    """A phrase dictionary and the text segments encoded against it.

    ``dictionary`` has one row per distinct ``phrase``, with its ``rank`` in byte order.

    ``parse`` has one row per phrase occurrence in each segment (``stretch``), with the phrase's
    ``rank``, ``start``, ``size`` and total occurrence count (``uses``).
    """

    dictionary: DataFrame
    parse: DataFrame

    @classmethod
    def of(cls, segments: DataFrame, phrase_bytes: int) -> PrefixFreeParse:
        """Parse segments with columns ``stretch``, ``text`` and ``copies`` (count in the corpus)."""
        texts = segments.select("stretch", "copies", "text")
        phrases = texts.mapInArrow(partial(_phrase_rows, phrase_bytes), _PHRASE_DDL)
        phrase_counts = stored(
            phrases.groupBy("phrase").agg(F.count("*").alias("uses"))
        )
        dictionary = materialize_with_ordered_ids(phrase_counts, ["phrase"], "rank")
        ranked = phrases.join(dictionary, "phrase").withColumn(
            "size", F.length("phrase")
        )
        return cls(dictionary, stored(ranked.drop("phrase")))

    def suffixes(self, depth: int) -> DataFrame:
        """Return the suffixes of the parse, truncated to windows of ``depth`` bytes.

        A window consists of a suffix of its ``head`` phrase, a ``core`` of whole phrases, and a
        prefix of its ``last`` phrase. Each row represents a run of consecutive ``windows`` that
        share all three, beginning at offset ``start`` in segment ``stretch``. The first window
        omits ``skip`` bytes of the head and includes ``reach`` bytes of the last phrase. Sorting
        the rows by core and last phrase gives the suffix array of the parse up to that depth.

        ``most_alike`` is an upper bound on the number of rows with the same core, or null if the
        core is empty.
        """
        rank_bits = self.dictionary.agg(F.bit_or("rank")).first()[0] or 1
        sorted_parse = self.parse.repartition("stretch").sortWithinPartitions("stretch")
        return sorted_parse.mapInArrow(
            partial(_suffix_rows, depth, rank_bits), _SUFFIX_DDL
        )

    def with_phrase(self, rows: DataFrame, rank_col: str) -> DataFrame:
        """Join the dictionary on ``rank_col`` to add the phrase bytes as ``<rank_col>_phrase``."""
        lookup = self.dictionary.selectExpr(
            f"rank AS {rank_col}", f"phrase AS {rank_col}_phrase"
        )
        return rows.join(lookup, rank_col)


def find_triggers(texts: TextBuffer, phrase_bytes: int) -> Spans:
    # Base-256 Karp-Rabin hash of the sliding window, mixed with a single multiplication.
    starts = np.flatnonzero(
        texts.eights * GOLDEN_RATIO_64 < np.uint64(2**64 // phrase_bytes)
    )
    starts = starts[(starts > 0) & (starts < texts.ends[-1])]
    spans = Spans(texts.owners(starts), starts, starts + TRIGGER_BYTES)
    return spans.take(spans.ends <= texts.ends[spans.owner])


def split_phrases(texts: TextBuffer, phrase_bytes: int) -> Spans:
    """Split texts into phrase spans, treating each text's start and end as implicit triggers."""
    triggers = find_triggers(texts, phrase_bytes)
    starts = np.sort(np.append(triggers.starts, texts.starts))
    return Spans(
        texts.owners(starts), starts, np.sort(np.append(triggers.ends, texts.ends))
    )


def _phrase_rows(
    phrase_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        texts = TextBuffer.of(batch["text"])
        spans = split_phrases(texts, phrase_bytes)
        yield (
            batch.select(["stretch", "copies"])
            .take(spans.owner)
            .append_column("start", pa.array(spans.starts - texts.starts[spans.owner]))
            .append_column("phrase", texts.slices(spans))
        )


def _suffix_rows(
    depth: int, rank_bits: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # A core encodes its ranks big-endian, omitting byte positions that are zero in every rank.
    rank_bytes = np.flatnonzero(list(rank_bits.to_bytes(8)))
    for parse in rebatch_by_key(batches, "stretch", PARSE_BYTES_AT_ONCE):
        # Map all segments into one offset space, far enough apart that no window spans two.
        is_first = run_start_mask(parse["stretch"].to_numpy())
        base_offsets = np.cumsum(is_first) << 32
        starts = base_offsets + parse["start"].to_numpy()
        sizes = parse["size"].to_numpy()
        order = np.argsort(2 * starts + sizes)
        starts, ends = starts[order], (starts + sizes)[order]
        ranks, frequencies = (
            parse[name].to_numpy()[order] for name in ("rank", "uses")
        )
        encoded_ranks = (
            ranks.astype(">i8").view(np.uint8).reshape(-1, 8).take(rank_bytes, axis=1)
        )
        is_last = np.append(is_first[1:], True)

        # Window offsets at which each phrase becomes the head phrase and the last phrase.
        head_from = starts + ~is_first
        last_from = np.where(
            is_first, starts, np.maximum(starts + TRIGGER_BYTES - depth, base_offsets)
        )
        limits = np.maximum(ends - depth + 1, base_offsets)[is_last]
        boundaries = np.sort(np.concatenate([head_from, last_from, limits]))
        boundaries = boundaries[run_start_mask(boundaries)]
        in_bounds = boundaries[:-1] < limits[(boundaries[:-1] >> 32) - 1]
        run_starts = boundaries[:-1][in_bounds]
        run_lengths = np.diff(boundaries)[in_bounds]

        for offset in range(0, len(run_starts), SUFFIXES_AT_ONCE):
            positions = run_starts[offset : offset + SUFFIXES_AT_ONCE]
            head, last = (
                np.searchsorted(edges, positions, "right") - 1
                for edges in (head_from, last_from)
            )
            has_trigger = last > head
            core_sizes = np.maximum(last - head - 1, 0)
            row_idx, core_pos = enumerate_counts(core_sizes)
            core_idx = head[row_idx] + 1 + core_pos
            min_freq = np.full(len(head), np.iinfo(np.int64).max)
            np.minimum.at(min_freq, row_idx, frequencies[core_idx])
            cores = encoded_ranks.take(core_idx, axis=0).tobytes()
            last_prefix_len = np.where(has_trigger, positions + depth - starts[last], 0)
            yield pa.record_batch(
                {
                    "core": split_buffer(cores, len(rank_bytes) * core_sizes),
                    "last": ranks[np.maximum(last, head)],
                    "head": ranks[head],
                    "skip": (positions - starts[head]).astype(np.int32),
                    "windows": run_lengths[offset : offset + SUFFIXES_AT_ONCE].astype(
                        np.int32
                    ),
                    "reach": last_prefix_len.astype(np.int32),
                    "copies": parse["copies"].take(head),
                    "stretch": parse["stretch"].take(head),
                    "start": positions - base_offsets[head],
                    "most_alike": pa.array(min_freq, mask=core_sizes == 0),
                }
            )

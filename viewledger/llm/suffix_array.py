"""Exact deduplication of long substrings, using a suffix array built from a prefix-free parse.

No phrase suffix that ends in a trigger is a prefix of another. Text suffixes can therefore be
sorted by their dictionary phrase suffix, with ties broken by the parse suffix that follows.
Duplicates are adjacent in this order, which is only computed to a depth of one window.

The dictionary and parse are built once over all candidate text, and parse suffixes are shuffled as
ranks. A suffix that occurs more than once, including its head phrase, is a known duplicate without
reading any text; in repetitive text, this covers most suffixes. Only for suffix array ranges that
contain a unique suffix are the head and last phrases fetched and the two sort orders combined.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.llm.arrays import (
    Spans,
    TextBuffer,
    run_start_mask,
    factorize,
    rebatch_by_key,
)
from viewledger.llm.documents import (
    stored,
    materialize_steps,
    unpack_rows,
    with_computed_columns,
    with_text,
)
from viewledger.llm.prefix_free import SUFFIX_COLUMNS, PrefixFreeParse, find_triggers
from viewledger.llm.repeats import max_group_size
from viewledger.llm.stretches import (
    REMOVED_DDL,
    Segments,
    merge_spans,
    with_spans,
    remove_spans,
)

# Length of the prefilter anchor at each trigger. Shorter anchors would often repeat by chance.
ANCHOR_BYTES = 32
# Bytes of suffixes a task sorts per batch, unless a single range is larger.
ORDERED_AT_ONCE = 8 << 20
# Chunk size for exploding a long phrase into its windows.
WINDOWS_AT_ONCE = 4096


@dataclass(frozen=True)
class SuffixArrayDedup:
    """Find every byte covered by a window of ``min_bytes`` that also occurs at another position.

    All occurrences count as duplicates, including overlapping ones and those within one document.
    Windows never cross documents. ``phrase_bytes`` is the mean distance between triggers and
    ``group_size`` is the maximum number of parse suffixes a task must hold at once; neither affects
    the result.

    Null or empty texts have no duplicates and are left unchanged. Texts are never truncated. Ids
    do not affect the result and may be null or non-unique; duplicate rows count as duplicate text.
    Empty input gives an empty result. Other columns pass through unless named like an output column.
    """

    min_bytes: int = 200
    phrase_bytes: int = 24
    group_size: int = 50_000

    def __post_init__(self):
        if self.min_bytes < 1 or self.phrase_bytes < 2:
            raise ValueError(
                "min_bytes must be at least 1, and phrase_bytes at least 2"
            )

    def find(self, docs: DataFrame) -> DataFrame:
        """Add ``removed``, the maximal duplicate byte ranges, and ``kept``, the remaining bytes."""
        return unpack_rows(self._cut(docs, whole_characters=False), "removed", "kept")

    def remove(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate spans, dropping documents that this leaves empty or whitespace-only.

        Partially duplicated multi-byte characters are kept, so the text remains valid UTF-8.
        """
        kept_text = F.col("kept").cast("string")
        deduped = self._cut(docs, whole_characters=True)
        return with_text(
            deduped.filter((F.size("removed") == 0) | kept_text.rlike(r"\S")), kept_text
        )

    def _cut(self, docs: DataFrame, whole_characters: bool) -> DataFrame:
        return with_computed_columns(
            with_spans(docs, materialize_steps(self._search, docs)),
            partial(_apply_spans, whole_characters=whole_characters),
            f"{REMOVED_DDL}, kept binary",
            F.col("row.text").cast("binary"),
            "spans",
        )

    def _search(self, docs: DataFrame) -> DataFrame:
        segments = Segments.of(docs, self._marks, self._between_unique_marks)
        unique_runs = self._unique_windows(
            PrefixFreeParse.of(segments.distinct, self.phrase_bytes)
        )
        # Append an empty sentinel run after the last window of each segment.
        sentinel = f"bigint(length(text)) - {self.min_bytes - 1}"
        unique_runs = unique_runs.union(
            segments.distinct.selectExpr("stretch", sentinel, sentinel)
        )
        gap_spans = f"""zip_with(array_prepend(runs.stop, 0L), runs.start, (first, stop) ->
            IF(first < stop, shiftleft(first, 32) + stop + {self.min_bytes - 1}, NULL))"""
        return segments.in_documents(
            unique_runs.groupBy("stretch")
            .agg(F.expr("sort_array(collect_list(struct(start, stop))) AS runs"))
            .selectExpr("stretch", f"array_compact({gap_spans}) AS spans")
        )

    def _marks(self, texts: TextBuffer) -> tuple[Spans, np.ndarray]:
        text_indices, starts, _ = find_triggers(texts, self.phrase_bytes)
        anchors = Spans(text_indices, starts, starts + ANCHOR_BYTES)
        anchors = anchors.take(anchors.ends <= texts.ends[text_indices])
        return anchors, texts.hashes(anchors)

    def _between_unique_marks(
        self, texts: TextBuffer, marks: Spans, is_repeated: np.ndarray
    ) -> Spans:
        """Return segments covering, exactly once, each window with no complete unique anchor."""
        unique = marks.take(~is_repeated)
        starts = np.sort(np.append(texts.starts, unique.starts + 1))
        ends = np.append(
            np.minimum(unique.starts + self.min_bytes, unique.ends - 1), texts.ends
        )
        ends = np.sort(ends)
        return Spans(texts.owners(starts), starts, ends).take(
            ends - starts >= self.min_bytes
        )

    def _unique_windows(self, parsed: PrefixFreeParse) -> DataFrame:
        """Return runs of windows that occur only once, as ``stretch``, ``start`` and ``stop``.

        Equal windows have the same ``core``, so each core is an independent suffix array range.
        """
        # Salt ranges that may be too large for one task; the ``lane`` column holds the salt.
        limit = max_group_size(parsed.parse, parsed.parse.count(), self.group_size)
        salt = f"""CASE WHEN most_alike IS NULL THEN hash(stretch, start)
                        WHEN most_alike > {limit}
                        THEN pmod(hash(stretch, start), most_alike DIV {limit} + 1) END AS lane"""
        over_range = "OVER (PARTITION BY core, lane)"
        candidates = stored(
            parsed.suffixes(self.min_bytes)
            .selectExpr("* EXCEPT (most_alike)", salt)
            .repartition("core", "lane")
            .groupBy(*SUFFIX_COLUMNS, "lane")
            .agg(*_equal_suffix_aggregates("start"))
            .selectExpr(
                "*",
                f"min(copies) {over_range} AS fewest",
                f"count(*) {over_range} AS members",
            )
            .filter("fewest = 1 OR lane IS NOT NULL")
        )

        def join_phrases(suffixes: DataFrame) -> DataFrame:
            suffixes = suffixes.select(*SUFFIX_COLUMNS, "copies", "stretch", "start")
            return parsed.with_phrase(parsed.with_phrase(suffixes, "head"), "last")

        singletons = candidates.filter("lane IS NULL AND members = 1")
        ordered = join_phrases(
            candidates.filter("lane IS NULL AND members > 1")
        ).repartition("core")
        ordered = ordered.sortWithinPartitions("core", "last")
        salted = (
            candidates.filter("lane IS NOT NULL")
            .groupBy(*SUFFIX_COLUMNS)
            .agg(*_equal_suffix_aggregates("start"))
        )
        return (
            singletons.selectExpr("stretch", "start", "start + windows AS stop")
            .union(
                ordered.mapInArrow(
                    _find_unique_windows, "stretch long, start long, stop long"
                )
            )
            .union(self._count_singly(join_phrases(salted)))
        )

    def _count_singly(self, suffixes: DataFrame) -> DataFrame:
        """Explode ranges too large for one task into individual windows and keep the unique ones."""
        step = WINDOWS_AT_ONCE
        return (
            suffixes.selectExpr(
                "*", f"explode(sequence(0, windows - 1, {step})) AS done"
            )
            .selectExpr(
                "*", f"explode(sequence(done, least(done + {step}, windows) - 1)) AS n"
            )
            .groupBy(
                F.expr(f"substring(head_phrase, skip + n + 1, {self.min_bytes})"),
                "core",
                F.expr("substring(last_phrase, 1, IF(reach > 0, reach + n, 0))"),
            )
            .agg(*_equal_suffix_aggregates("start + n"))
            .filter("copies = 1")
            .selectExpr("stretch", "start", "start + 1 AS stop")
        )


def _equal_suffix_aggregates(start: str) -> list[Column]:
    """Build aggregates over equal suffixes. The position is only valid when ``copies`` is 1."""
    exprs = (
        "sum(copies) AS copies",
        "min(stretch) AS stretch",
        f"min({start}) AS start",
    )
    return [F.expr(expr) for expr in exprs]


def _find_unique_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Given suffixes in parse order, yield windows that differ from their lexicographic neighbours.

    A row's windows overlap, so those between two duplicate windows need not be tracked separately.
    """
    for batch in rebatch_by_key(batches, "core", ORDERED_AT_ONCE):
        heads = TextBuffer.of(batch["head_phrase"])
        lasts = TextBuffer.of(batch["last_phrase"])
        skip, n_windows, reach = (
            batch[name].to_numpy() for name in ("skip", "windows", "reach")
        )
        max_lengths = heads.ends - heads.starts - skip
        # Longest common prefix (LCP) of each row with the previous one, beyond their shared core.
        lcp = lasts.common_prefixes(*map(lasts.whole().take, np.s_[:-1, 1:]))
        lcp = np.where(run_start_mask(factorize(batch["core"])), -1, np.append(0, lcp))
        _, first_rows, phrase_ids = np.unique(
            batch["head"], return_index=True, return_inverse=True
        )

        first_dup = n_windows.copy()
        last_dup = np.full(len(batch), -1)
        phrases = heads.whole().take(first_rows)
        for length, ranks in _rank_dictionary_suffixes(
            heads, phrases, max_lengths.max()
        ):
            window = max_lengths - length
            order = np.flatnonzero((window >= 0) & (window < n_windows))
            order = np.sort(ranks[phrase_ids[order]] << 32 | order) & 0xFFFFFFFF
            tail_ranks = np.cumsum(lcp < np.maximum(reach + window, 0))
            is_equal = (np.diff(ranks[phrase_ids[order]]) == 0) & (
                np.diff(tail_ranks[order]) == 0
            )
            dup_rows = np.append(order[:-1][is_equal], order[1:][is_equal])
            first_dup[dup_rows] = window[dup_rows]
            last_dup[dup_rows] = np.maximum(last_dup[dup_rows], window[dup_rows])

        start = batch["start"].to_numpy()
        is_unique = batch["copies"].to_numpy() == 1
        for first, stop in (
            (0, first_dup),
            (np.maximum(last_dup + 1, first_dup), n_windows),
        ):
            runs = {
                "stretch": batch["stretch"],
                "start": start + first,
                "stop": start + stop,
            }
            yield pa.record_batch(runs).filter(is_unique & (first < stop))


def _rank_dictionary_suffixes(texts: TextBuffer, phrases: Spans, max_length: int):
    """Yield each suffix length and the phrases' ranks at it, induced from the previous length.

    Equal windows have their first trigger at the same offset, so suffixes of different lengths
    never need to be compared.
    """
    lengths = phrases.ends - phrases.starts
    ranks = np.zeros(len(lengths), np.int64)
    active = np.arange(len(lengths))
    for length in range(1, max_length + 1):
        active = active[lengths[active] >= length]
        first_bytes = texts.data[phrases.ends[active] - length].astype(np.int64)
        ranks[active] = np.unique(
            first_bytes << 32 | ranks[active], return_inverse=True
        )[1]
        yield length, ranks


def _apply_spans(
    texts: pa.Array, spans: pa.Array, whole_characters: bool
) -> list[tuple]:
    results = []
    for text, doc_spans in zip(texts.to_pylist(), spans):
        removed = merge_spans(doc_spans)
        if whole_characters:
            trimmed = (_trim_to_char_boundaries(text, *span) for span in removed)
            removed = [(start, end) for start, end in trimmed if start < end]
        results.append((removed, remove_spans(text, removed) if removed else text))
    return results


def _trim_to_char_boundaries(text: bytes, start: int, end: int) -> tuple[int, int]:
    while start < end and text[start] & 0xC0 == 0x80:
        start += 1
    while start < end < len(text) and text[end] & 0xC0 == 0x80:
        end -= 1
    return start, end

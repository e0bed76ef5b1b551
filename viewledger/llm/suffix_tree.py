"""Substring deduplication across documents, using prefix-partitioned word-level suffix trees.

Partitioning follows Mansour et al. (2011), "ERA: efficient serial and parallel suffix tree
construction for very long strings". Suffixes are grouped by their first word, and a prefix with too
many suffixes to fit in memory is extended until its groups fit. Each group is one subtree, built
top-down by a task. An internal node at the minimum match depth is a repeat, and its leaves give the
locations. Construction stops at that depth: a longer repeat appears as such nodes at consecutive
words, which are merged into one maximal repeat.

Only suffixes that can repeat become leaves. Identical windows share the same *anchor* (their word
n-gram with the minimum hash), so a window whose anchor occurs once in the corpus is unique.
Subtrees are built within each batch of similar text before they are built across the corpus, so a
leaf is shuffled only if it is still unresolved and may have a duplicate elsewhere.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.llm import repeats
from viewledger.llm.arrays import (
    Spans,
    TextBuffer,
    ngram_hashes,
    factorize,
    merge_ranges,
)
from viewledger.llm.documents import (
    materialize_steps,
    unpack_rows,
    with_computed_columns,
    word_count,
)
from viewledger.llm.stretches import (
    REMOVED_DDL,
    Segments,
    merge_spans,
    with_spans,
    remove_spans,
)

ANCHOR_WORDS = 5
# Number of edge-label bytes compared in the first split of a subtree.
INITIAL_RANGE = 24
# Approximate bytes of fingerprint rows per byte of text (two longs per word).
FINGERPRINT_BYTES = 3


@dataclass(frozen=True)
class SubstringDedup:
    """Find words covered by a ``min_words`` window that also occurs in a document with a lower id.

    Words are compared exactly, ignoring differences in the whitespace between them. ``group_size``
    is the maximum number of leaves per subtree and does not affect the result.

    Null or empty texts have no words and are left unchanged. Long texts are not truncated. Rows
    with the same id, including duplicate rows, are not deduplicated against each other, and null
    ids sort last. Empty input produces empty output. Other columns pass through unless their names
    collide with an output column.
    """

    min_words: int = 13
    group_size: int = 200_000

    def __post_init__(self):
        if self.min_words < 1:
            raise ValueError("min_words must be at least 1")

    def find(self, docs: DataFrame) -> DataFrame:
        """Add columns for the duplicate spans and the deduplicated text.

        ``removed`` holds the byte ranges of the maximal repeats and ``kept`` the remaining text.
        ``n_words`` is the original word count and ``n_removed`` the number of words removed.
        """
        result_df = with_computed_columns(
            with_spans(docs, materialize_steps(self._search, docs)),
            _apply_spans,
            f"{REMOVED_DDL}, kept string, n_words long, n_removed long",
            F.col("row.text").cast("binary"),
            "spans",
        )
        return unpack_rows(result_df, "removed", "kept", "n_words", "n_removed")

    def _search(self, docs: DataFrame) -> DataFrame:
        segments = Segments.of(docs, self._anchored_windows, _merge_repeated_anchors)
        candidates_df = repeats.colocate_similar_segments(
            segments.distinct, self._anchored_windows
        )
        leaf_fn = partial(self._leaves, crowded=[])
        local_repeats, candidates_df = repeats.find_local_repeats(
            candidates_df, leaf_fn, _later_leaves_of_deep_nodes
        )

        waves = repeats.wave_count(
            candidates_df, FINGERPRINT_BYTES, segments.corpus_bytes
        )
        candidates_df = repeats.filter_by_shared_fingerprint(
            candidates_df, self._fingerprints, waves
        )

        waves = repeats.wave_count(candidates_df, self.min_words, segments.corpus_bytes)
        leaf_fn = partial(
            self._leaves, crowded=self.crowded_prefixes(candidates_df, waves)
        )
        spans_df = repeats.find_repeated_spans(
            candidates_df, leaf_fn, _later_leaves_of_deep_nodes, waves, local_repeats
        )
        return segments.in_documents(spans_df)

    def crowded_prefixes(
        self, segments_df: DataFrame, waves: int = 1
    ) -> list[np.ndarray]:
        """Return hashes of the hot prefixes (too many suffixes) of 1, 2, 4, ... words."""
        texts_df = segments_df.selectExpr("string(text) AS text")
        n_suffixes = (
            texts_df.agg(F.sum(word_count() - self.min_words + 1)).first()[0] or 0
        )
        limit = repeats.max_group_size(segments_df, n_suffixes, self.group_size, waves)
        hot_prefixes: list[np.ndarray] = []
        while 2 ** len(hot_prefixes) < self.min_words:
            prefix_fn = partial(self._longest_prefixes, crowded=list(hot_prefixes))
            hot_keys = repeats.find_hot_keys(segments_df, prefix_fn, limit)
            if not len(hot_keys):
                break
            hot_prefixes.append(hot_keys)
        return hot_prefixes

    def _anchored_windows(self, texts: TextBuffer) -> tuple[Spans, np.ndarray]:
        """Return the span and anchor hash of each run of windows that share an anchor."""
        words = texts.words()
        width = min(ANCHOR_WORDS, self.min_words)
        window_starts = words.run_starts(self.min_words)
        min_hashes = ngram_hashes(texts.hashes(words), width)
        for _ in range(self.min_words - width):
            min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
        anchors = min_hashes[window_starts]
        text_idx = words.owner[window_starts]
        boundaries = np.flatnonzero((np.diff(anchors) != 0) | (np.diff(text_idx) != 0))
        first = np.append(window_starts[:1], window_starts[boundaries + 1])
        last = (
            np.append(window_starts[boundaries], window_starts[-1:])
            + self.min_words
            - 1
        )
        return (
            Spans(words.owner[first], words.starts[first], words.ends[last]),
            min_hashes[first],
        )

    def _fingerprints(self, texts: TextBuffer) -> tuple[Spans, np.ndarray]:
        """Return the span of each window and a hash of its words."""
        words = texts.words()
        first = words.run_starts(self.min_words)
        ends = words.ends[first + self.min_words - 1]
        hashes = ngram_hashes(texts.hashes(words), self.min_words)
        return Spans(words.owner[first], words.starts[first], ends), hashes[first]

    def _leaves(
        self, texts: TextBuffer, crowded: list[np.ndarray]
    ) -> tuple[Spans, np.ndarray]:
        """Return each suffix, truncated to the tree depth, and the prefix key of its subtree."""
        words = texts.words()
        first = words.run_starts(self.min_words)
        ends = words.ends[first + self.min_words - 1]
        prefixes, _ = self._prefixes(texts.hashes(words), first, crowded)
        return Spans(words.owner[first], words.starts[first], ends), prefixes

    def _longest_prefixes(
        self, texts: TextBuffer, crowded: list[np.ndarray]
    ) -> np.ndarray:
        """Return the prefixes of distinct leaves whose shorter prefixes are all hot keys."""
        words = texts.words()
        hashes = texts.hashes(words)
        first = words.run_starts(self.min_words)
        distinct_idx = np.unique(
            ngram_hashes(hashes, self.min_words)[first], return_index=True
        )[1]
        prefixes, longest_idx = self._prefixes(hashes, first[distinct_idx], crowded)
        return prefixes[longest_idx]

    def _prefixes(
        self, word_hashes: np.ndarray, first: np.ndarray, crowded: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        prefixes = ngram_hashes(word_hashes, 1)[first]
        active_idx = np.arange(len(first))
        for level, hot_keys in enumerate(crowded, 1):
            active_idx = active_idx[repeats.is_hot_key(prefixes[active_idx], hot_keys)]
            extended_hashes = ngram_hashes(word_hashes, min(2**level, self.min_words))
            prefixes[active_idx] = extended_hashes[first[active_idx]]
        return prefixes, active_idx


def _merge_repeated_anchors(
    texts: TextBuffer, marks: Spans, recurs: np.ndarray
) -> Spans:
    starts, ends = merge_ranges(marks.starts[recurs], marks.ends[recurs])
    return Spans(texts.owners(starts), starts, ends)


def _later_leaves_of_deep_nodes(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Build subtrees for complete groups and return leaves that also occur in an earlier document.

    Each iteration splits every open node on the next byte range of its leaves, and the range
    doubles as fewer leaves remain. A node whose leaves all come from one document is pruned, since
    nothing below it is shared. A node still open at the end of its leaves is a full-depth internal
    node.
    """
    paths = _normalize_whitespace(rows["text"])
    doc_ids = rows["doc_id"].to_numpy()
    lengths = pc.binary_length(paths).to_numpy()
    leaves = np.arange(len(rows))
    nodes = factorize(rows["key"])
    is_duplicate = np.zeros(len(rows), np.bool_)
    depth, range_size = 0, INITIAL_RANGE
    while len(leaves):
        edges = factorize(
            pc.binary_slice(paths.take(leaves), depth, depth + range_size)
        )
        nodes = factorize(pa.array(nodes << 32 | edges))
        depth = depth + range_size
        range_size = 2 * range_size
        has_earlier_match = repeats.occurs_in_earlier_document(nodes, doc_ids[leaves])
        is_full_depth = lengths[leaves] < depth
        is_duplicate[leaves[has_earlier_match & is_full_depth]] = True
        is_open = (np.bincount(nodes, has_earlier_match) > 0)[nodes] & ~is_full_depth
        leaves, nodes = leaves[is_open], nodes[is_open]
    return rows.filter(is_duplicate)


def _normalize_whitespace(passages: pa.Array) -> pa.Array:
    """Collapse each whitespace run to one space. Passages must start and end with a word."""
    passages = passages.cast(pa.large_binary())
    _, offsets, data = passages.buffers()
    offsets = np.frombuffer(offsets, np.int64)[passages.offset :][: len(passages) + 1]
    text_bytes = data[offsets[0] : offsets[-1]].to_pybytes()
    text_bytes = np.frombuffer(
        text_bytes.translate(bytes.maketrans(b"\t\n\v\f\r", b" " * 5)), np.uint8
    )
    is_space = text_bytes == ord(" ")
    extra_spaces = np.flatnonzero(is_space[1:] & is_space[:-1])
    offsets = offsets - offsets[0]
    buffers = (
        offsets - np.searchsorted(extra_spaces, offsets),
        np.delete(text_bytes, extra_spaces),
    )
    return pa.Array.from_buffers(
        passages.type, len(passages), [None, *map(pa.py_buffer, buffers)]
    )


def _apply_spans(texts: pa.Array, spans: pa.Array) -> list[tuple]:
    results = []
    for text, text_spans in zip(texts.to_pylist(), spans):
        removed_spans = merge_spans(text_spans)
        deduped_text = remove_spans(text, removed_spans) if removed_spans else text
        n_removed = sum(len(text[start:end].split()) for start, end in removed_spans)
        results.append(
            (removed_spans, deduped_text, len(text.split()) if text else 0, n_removed)
        )
    return results

"""Benchmark decontamination of training text using a word-level generalised suffix automaton.

The automaton (Blumer et al. 1985) accepts every contiguous word sequence (*run*) of every benchmark
item. A single pass over the training text gives the longest match ending at each word. A match is a
hit if it covers a full *window* (n-gram), or an entire item that is shorter than the window.

For a small benchmark, one automaton is shipped to the executors, avoiding a shuffle. A large
benchmark is sharded with one automaton per shard, and only the few candidate runs from the corpus
are shuffled to the shards they may match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from viewledger.llm.arrays import (
    ALPHANUMERIC,
    Spans,
    TextBuffer,
    ngram_hashes,
    merge_ranges,
)
from viewledger.llm.documents import (
    DOC_KEY,
    DOC_KEY_DDL,
    doc_key_columns,
    pack_rows,
    materialize_steps,
    unpack_rows,
    with_computed_columns,
    with_text,
)
from viewledger.llm.stretches import remove_spans
from viewledger.llm.window_routing import cogroup_items_with_runs

_MATCH_COLUMNS = {
    "longest_match": "long",
    "item_ids": "array<string>",
    "hits": "array<struct<first_word: int, end_word: int>>",
}
_MATCH_DDL = ", ".join(
    f"{name} {sql_type}" for name, sql_type in _MATCH_COLUMNS.items()
)
_SLOTS_PER_WORD = 32
_SEPARATORS_TO_SPACE = bytes(
    byte if ALPHANUMERIC[byte] else ord(" ") for byte in range(256)
)


class SuffixAutomaton:
    """Word-level suffix automaton over items. States that end a window are marked with item IDs."""

    def __init__(self, items: Sequence[tuple[str, bytes]], window: int):
        self.moves: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.window = window
        texts = TextBuffer([text.lower() for _, text in items])
        spans = texts.words(ALPHANUMERIC)
        words = texts.slices(spans).to_pylist()
        bounds = np.searchsorted(spans.owner, np.arange(len(items) + 1))
        sequences = [words[start:end] for start, end in zip(bounds, bounds[1:])]
        for sequence in sequences:
            last = 0
            for word in sequence:
                last = self._extend(last, word)
        self._mark_windows([item_id for item_id, _ in items], sequences, window)

        # Prefilter hash tables: the items' bigrams, and the shortest window containing each word.
        n_slots = _SLOTS_PER_WORD * len(words) + 1
        hashes = texts.hashes(spans)
        self.known_pairs = np.zeros(n_slots, np.bool_)
        self.known_pairs[ngram_hashes(hashes, 2)[spans.run_starts(2)] % n_slots] = True
        self.shortest = np.full(n_slots, np.iinfo(np.int32).max, np.int32)
        window_sizes = np.minimum(np.diff(bounds), window)
        np.minimum.at(self.shortest, hashes % n_slots, window_sizes[spans.owner])

    def promising_runs(
        self, texts: TextBuffer, words: Spans
    ) -> Iterator[tuple[int, int]]:
        """Return candidate word ranges, split at unknown bigrams since no match can span one."""
        hashes = texts.hashes(words)
        n_slots = len(self.shortest)
        extends = self.known_pairs[ngram_hashes(hashes, 2) % n_slots] & (
            np.diff(words.owner) == 0
        )
        bounds = np.concatenate([[0], np.flatnonzero(~extends) + 1, [len(hashes)]])
        sizes = np.diff(bounds)
        candidates = np.flatnonzero(
            self.shortest[hashes % n_slots] <= np.repeat(sizes, sizes)
        )
        runs = np.unique(np.searchsorted(bounds, candidates, "right") - 1)
        return zip(bounds[runs].tolist(), bounds[runs + 1].tolist())

    def stream(
        self, words: Sequence[bytes]
    ) -> Iterator[tuple[int, int, int, set[str]]]:
        """Yield (start, end, longest match length, item IDs) for each matching window."""
        state = match_len = 0
        for end, word in enumerate(words, 1):
            while state and word not in self.moves[state]:
                state = self.link[state]
                match_len = self.length[state]
            if word in self.moves[state]:
                state = self.moves[state][word]
                match_len = match_len + 1
            marked_state = self.nearest_marked[state]
            while marked_state:
                for size, item_ids in self.windows[marked_state].items():
                    if size <= match_len:
                        yield end - size, end, match_len, item_ids
                marked_state = self.nearest_marked[self.link[marked_state]]

    def findings(
        self, words: Sequence[bytes], word_offset: int
    ) -> tuple[int, set[str], list]:
        """Return the longest match length, item IDs and hit ranges for a run at ``word_offset``."""
        longest, matched_ids, hits = 0, set(), []
        for start, end, match_len, item_ids in self.stream(words):
            hits.append((word_offset + start, word_offset + end))
            matched_ids |= item_ids
            longest = max(
                longest, match_len if end - start == self.window else end - start
            )
        return longest, matched_ids, hits

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.moves[last]:
            return self._exact_successor(last, word)
        new_state = self._add(self.length[last] + 1, 0, {})
        state = last
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: bytes) -> int:
        """Return the state whose longest run is this state's plus ``word``, cloning if needed."""
        target = self.moves[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add(
            self.length[state] + 1, self.link[target], dict(self.moves[target])
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.link[state]
        return clone

    def _add(self, length: int, suffix_link: int, transitions: dict[bytes, int]) -> int:
        self.length.append(length)
        self.link.append(suffix_link)
        self.moves.append(transitions)
        return len(self.moves) - 1

    def _mark_windows(
        self, item_ids: list[str], sequences: list[list[bytes]], window: int
    ) -> None:
        self.windows: dict[int, dict[int, set[str]]] = {}
        for item_id, sequence in zip(item_ids, sequences):
            state, size = 0, min(window, len(sequence))
            for prefix_len, word in enumerate(sequence, 1):
                state = self.moves[state][word]
                if prefix_len >= size:
                    while self.length[self.link[state]] >= size:
                        state = self.link[state]
                    self.windows.setdefault(state, {}).setdefault(size, set()).add(
                        item_id
                    )
        self.nearest_marked = [0] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            inherited = self.nearest_marked[self.link[state]]
            self.nearest_marked[state] = state if state in self.windows else inherited


@dataclass(frozen=True)
class Decontamination:
    """Finds n-gram overlap between documents and benchmark items (``item_id``, ``text``).

    Matching ignores ASCII case and punctuation. A document is *contaminated* if hits cover at least
    ``coverage_percent`` of its words. The benchmark is sharded so that each automaton holds at most
    roughly ``automaton_bytes`` of it. Sharding does not affect the results, and the corpus is
    searched once regardless of the number of shards.

    Documents with null or empty text are clean, and items with null or empty text match nothing.
    Texts are never truncated. Every document row gets its own result, regardless of its ID. Items
    that share an ID count as one item, and a null item ID becomes ''. An empty corpus produces an
    empty result, and an empty benchmark leaves all documents clean. Other columns pass through
    unless an output column has the same name.
    """

    window_words: int = 13
    coverage_percent: int = 5
    max_span_words: int = 50
    automaton_bytes: int = 1 << 20

    def find(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Add ``n_words``, ``n_hit``, ``contaminated`` and the match detail columns.

        ``hits`` holds the merged ranges of matched words and ``item_ids`` the sorted matching IDs.
        ``longest_match`` is the length of the longest run covered, in order, by one item's windows.
        """
        scanned_df = self._scanned(docs, benchmark)
        return unpack_rows(
            scanned_df, "n_words", "n_hit", "contaminated", *_MATCH_COLUMNS
        )

    def remove(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Drop contaminated documents and remove hits over ``max_span_words`` from the rest."""
        clean_df = self._scanned(docs, benchmark).where("NOT contaminated")
        return with_text(clean_df, F.coalesce("shortened", "row.text"))

    def _scanned(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        items = benchmark.where("text <> ''")
        items = items.selectExpr(
            "coalesce(string(item_id), '') AS item_id", "binary(text) AS text"
        )
        n_bytes = (
            items.agg(F.sum(F.length("text") + F.octet_length("item_id"))).first()[0]
            or 0
        )
        if n_bytes <= self.automaton_bytes:
            null_cols = {
                name: F.lit(None).cast(sql_type)
                for name, sql_type in _MATCH_COLUMNS.items()
            }
            return self._concluded(
                pack_rows(docs, **null_cols), _to_item_pairs(items.toArrow())
            )
        search = partial(
            self._search_shards, items, math.ceil(n_bytes / self.automaton_bytes)
        )
        matches = materialize_steps(search, docs)
        return self._concluded(
            pack_rows(docs, **doc_key_columns()).join(matches, DOC_KEY, "left"), []
        )

    def _search_shards(
        self, items: DataFrame, n_shards: int, docs: DataFrame
    ) -> DataFrame:
        """Search each benchmark shard and aggregate the matches per candidate document."""
        schema = StructType.fromDDL(f"{DOC_KEY_DDL}, {_MATCH_DDL}")
        row_type = to_arrow_type(schema)

        def search_shard(shard: pa.Table, runs: pa.Table) -> pa.Table:
            automaton = SuffixAutomaton(_to_item_pairs(shard), self.window_words)
            results = []
            for run in runs.to_pylist():
                words = run["text"].translate(_SEPARATORS_TO_SPACE).split()
                longest, item_ids, hits = automaton.findings(words, run["first_word"])
                results.append(
                    (*map(run.get, DOC_KEY), longest, sorted(item_ids), hits)
                )
            return pa.Table.from_struct_array(pa.array(results, row_type))

        cogrouped = cogroup_items_with_runs(items, docs, n_shards, self.window_words)
        matches = cogrouped.applyInArrow(search_shard, schema)
        aggs = (
            F.flatten(F.collect_set(name)).alias(name) for name in ("item_ids", "hits")
        )
        return matches.groupBy(*DOC_KEY).agg(
            F.max("longest_match").alias("longest_match"), *aggs
        )

    def _concluded(self, df: DataFrame, items: list[tuple[str, bytes]]) -> DataFrame:
        """Flag contaminated rows, combining their existing matches with those against ``items``."""
        ddl = f"n_words long, n_hit long, shortened string, {_MATCH_DDL}"
        scan = partial(self._scan, SuffixAutomaton(items, self.window_words))
        flag_expr = f"n_hit > 0 AND 100 * n_hit >= {self.coverage_percent} * n_words AS contaminated"
        return with_computed_columns(
            df, scan, ddl, "row.text", *_MATCH_COLUMNS
        ).selectExpr("*", flag_expr)

    def _scan(
        self, automaton: SuffixAutomaton, column: pa.Array, *prior_matches: pa.Array
    ) -> list:
        """Scan a batch of texts and merge the results with ``prior_matches`` from other automata."""
        texts = TextBuffer.of(column, lower=True)
        words = texts.words(ALPHANUMERIC)
        word_offsets = np.searchsorted(words.owner, np.arange(len(texts) + 1)).tolist()
        longest = prior_matches[0].fill_null(0).to_pylist()
        matched_ids = [set(item_ids or ()) for item_ids in prior_matches[1].to_pylist()]
        hits = [
            [tuple(hit.values()) for hit in row or ()]
            for row in prior_matches[2].to_pylist()
        ]
        for first, end in automaton.promising_runs(texts, words):
            doc_idx = words.owner[first]
            run = texts.slices(words.take(slice(first, end))).to_pylist()
            match_len, item_ids, ranges = automaton.findings(
                run, first - word_offsets[doc_idx]
            )
            hits[doc_idx] += ranges
            matched_ids[doc_idx] |= item_ids
            longest[doc_idx] = max(longest[doc_idx], match_len)

        results = []
        for doc_idx, (first, end) in enumerate(zip(word_offsets, word_offsets[1:])):
            n_hit, cleaned_text, ranges = 0, None, []
            if hits[doc_idx]:
                starts, stops = merge_ranges(*np.transpose(hits[doc_idx]))
                n_hit = (stops - starts).sum()
                ranges = list(zip(starts.tolist(), stops.tolist()))
                spans = np.transpose(
                    [words.starts[first + starts], words.ends[first + stops - 1]]
                )
                spans = (
                    spans[stops - starts > self.max_span_words] - texts.starts[doc_idx]
                )
                if len(spans):
                    cleaned_text = remove_spans(
                        column[doc_idx].as_py().encode(), spans.tolist()
                    )
            match_values = longest[doc_idx], sorted(matched_ids[doc_idx]), ranges
            results.append((end - first, n_hit, cleaned_text, *match_values))
        return results


def _to_item_pairs(items: pa.Table) -> list[tuple[str, bytes]]:
    return list(zip(items["item_id"].to_pylist(), items["text"].to_pylist()))

"""Compare byte-level and word-level exact substring deduplication with brute-force references."""

import random
import re
from collections import Counter
from hashlib import sha256

import pytest

from tests.llm.corpora import (
    edge_case_rows,
    documents,
    make_overlapping_docs,
    random_text,
    sample_rows,
    sorted_rows,
    with_conflicting_columns,
)
from viewledger.llm import (
    prefix_free,
    queries,
    repeats,
    stretches,
    suffix_array,
    suffix_tree,
)
from viewledger.llm.arrays import TextBuffer
from viewledger.llm.prefix_free import TRIGGER_BYTES, PrefixFreeParse
from viewledger.llm.suffix_array import SuffixArrayDedup
from viewledger.llm.suffix_tree import SubstringDedup


def reference_byte_dedup(rows: list[tuple], min_bytes: int) -> list[tuple]:
    """Return (doc_id, removed byte ranges, remaining bytes) for each row."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        t[i : i + min_bytes] for t in texts for i in range(len(t) - min_bytes + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - min_bytes + 1):
            if window_counts[text[start : start + min_bytes]] > 1:
                removal_mask[start : start + min_bytes] = b"x" * min_bytes
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                [match.span() for match in re.finditer(b"x+", removal_mask)],
                kept_bytes,
            )
        )
    return results


def reference_word_dedup(rows: list[tuple], min_words: int) -> list[tuple]:
    """Return (doc_id, word count, removed word count, remaining words) for each row."""
    tokenized_docs = [
        (2**63 if doc_id is None else doc_id, tuple((text or "").encode().split()))
        for doc_id, text in rows
    ]
    min_rank_by_ngram = {}
    for rank, words in sorted(tokenized_docs):
        for start in range(len(words) - min_words + 1):
            min_rank_by_ngram.setdefault(words[start : start + min_words], rank)
    results = []
    for (doc_id, _), (rank, words) in zip(rows, tokenized_docs):
        duplicate_starts = (
            i
            for i in range(len(words) - min_words + 1)
            if min_rank_by_ngram[words[i : i + min_words]] < rank
        )
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(min_words)
        }
        kept_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        results.append((doc_id, len(words), len(removed_positions), kept_words))
    return results


def assert_byte_dedup_matches(dedup: SuffixArrayDedup, docs_df, rows) -> None:
    results = dedup.find(docs_df).collect()
    actual = [
        (r.doc_id, [tuple(span) for span in r.removed], bytes(r.kept or b""))
        for r in results
    ]
    assert sorted_rows(actual) == sorted_rows(
        reference_byte_dedup(rows, dedup.min_bytes)
    )


def assert_word_dedup_matches(dedup: SubstringDedup, docs_df, rows) -> None:
    results = dedup.find(docs_df).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_removed, (r.kept or "").encode().split())
        for r in results
    ]
    assert sorted_rows(actual) == sorted_rows(
        reference_word_dedup(rows, dedup.min_words)
    )


def test_repeated_bytes_match_reference_on_sample_corpus(spark, test_data):
    rows = sample_rows(test_data, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for (_, text), (doc_id, spans, kept_bytes) in zip(
            rows, reference_byte_dedup(rows, 200)
        )
    ]
    assert sorted_rows(
        queries.repeated_bytes(spark, test_data / "sf0.01")
    ) == sorted_rows(expected)


def test_repeated_passages_match_reference_on_sample_corpus(spark, test_data):
    rows = sample_rows(test_data, "documents", "doc_id", "text")
    expected = [
        (*row[:3], sha256(b" ".join(row[3])).hexdigest())
        for row in reference_word_dedup(rows, 13)
    ]
    assert sorted_rows(
        queries.repeated_passages(spark, test_data / "sf0.01")
    ) == sorted_rows(expected)


@pytest.mark.parametrize(
    "rows", [edge_case_rows(), [], [(1, None)]], ids=["awkward", "none", "null"]
)
def test_handles_edge_case_rows_and_conflicting_columns(spark, rows):
    docs_df = with_conflicting_columns(documents(spark, rows))
    assert_byte_dedup_matches(SuffixArrayDedup(), docs_df, rows)
    assert_word_dedup_matches(SubstringDedup(), docs_df, rows)


@pytest.mark.parametrize(
    "settings", [(200, 32, 3), (200, 300, 50), (40, 4, 10), (5, 32, 1000)]
)
def test_byte_dedup_is_independent_of_phrase_and_group_sizes(spark, settings):
    rows = make_overlapping_docs(3, 150)
    assert_byte_dedup_matches(SuffixArrayDedup(*settings), documents(spark, rows), rows)


@pytest.mark.parametrize("settings", [(13, 2), (30, 10), (2, 5)])
def test_word_dedup_is_independent_of_group_size(spark, settings):
    rows = make_overlapping_docs(4, 150) + [
        (200 + n, random_text(n, 300, vocabulary=1)) for n in range(10)
    ]
    assert_word_dedup_matches(SubstringDedup(*settings), documents(spark, rows), rows)


def test_handles_multiple_passes_and_groups_spanning_batches(
    spark, settings, monkeypatch
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    monkeypatch.setattr(repeats, "SUFFIXES_AT_ONCE", 20)
    monkeypatch.setattr(repeats, "wave_count", lambda *_: 3)
    monkeypatch.setattr(stretches, "MARKS_AT_ONCE", 30)
    monkeypatch.setattr(prefix_free, "PARSE_BYTES_AT_ONCE", 900)
    monkeypatch.setattr(prefix_free, "SUFFIXES_AT_ONCE", 5)
    monkeypatch.setattr(suffix_array, "ORDERED_AT_ONCE", 2000)
    monkeypatch.setattr(suffix_array, "WINDOWS_AT_ONCE", 3)
    rows = make_overlapping_docs(5, 100)
    assert_byte_dedup_matches(SuffixArrayDedup(), documents(spark, rows), rows)
    assert_word_dedup_matches(SubstringDedup(), documents(spark, rows), rows)


def test_periodic_text_emits_each_distinct_window_once(spark, settings, monkeypatch):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    leaf_count = spark.sparkContext.accumulator(0)
    original_later_leaves = suffix_tree._later_leaves_of_deep_nodes

    def later_leaves_spy(batch):
        leaf_count.add(len(batch))
        return original_later_leaves(batch)

    monkeypatch.setattr(suffix_tree, "_later_leaves_of_deep_nodes", later_leaves_spy)
    rows = [(n // 2, f"{'to be ' * 200}{n} {'to be ' * 9}") for n in range(10)]
    assert_word_dedup_matches(SubstringDedup(), documents(spark, rows), rows)
    assert 0 < leaf_count.value <= 60 * len(rows)


def test_near_duplicate_leaves_are_resolved_before_shuffle(
    spark, settings, monkeypatch
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    shuffled_count = spark.sparkContext.accumulator(0)
    original_with_echoes = repeats._with_echoes

    def with_echoes_spy(batch, copy_of):
        shuffled_count.add(len(batch) - batch["text"].null_count)
        return original_with_echoes(batch, copy_of)

    def make_near_duplicate(doc_id: int) -> str:
        words = random_text(doc_id // 3, 300).split()
        words[50 + 70 * (doc_id % 3)] = f"edit{doc_id}"
        return " ".join(words[20 * (doc_id % 3 == 1) : 300 - 20 * (doc_id % 3 == 2)])

    monkeypatch.setattr(repeats, "_with_echoes", with_echoes_spy)
    rows = [(n, make_near_duplicate(n)) for n in range(90)]
    assert_word_dedup_matches(SubstringDedup(), documents(spark, rows), rows)
    assert shuffled_count.value < 100 * len(rows)


@pytest.mark.parametrize("batch_rows", ["1", "3", "10000"])
def test_word_dedup_is_independent_of_segment_batching(spark, settings, batch_rows):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    left_words = random_text(1, 40).split()
    right_words = random_text(2, 40).split()
    # Document 3 is removed entirely, but still holds the first occurrence of the boundary n-grams.
    boundary_words = left_words[-7:] + right_words[:7]
    tokenized_docs = [
        (1, left_words),
        (2, right_words),
        (3, left_words + right_words),
        (3, boundary_words),
        (4, boundary_words),
        (4, boundary_words),
        (None, boundary_words),
    ]
    rows = [(doc_id, " ".join(words)) for doc_id, words in tokenized_docs]
    rows += [
        (5, "\n ".join(left_words[3:])),
        (6, None),
        (None, ""),
        *make_overlapping_docs(6, 30)[7:],
    ]
    assert_word_dedup_matches(SubstringDedup(), documents(spark, rows), rows)


def test_word_dedup_tolerates_fingerprint_collisions(spark):
    class CollidingHashDedup(SubstringDedup):
        def _fingerprints(self, texts):
            windows, hashes = super()._fingerprints(texts)
            return windows, hashes % 500

    rows = make_overlapping_docs(7, 60)
    assert_word_dedup_matches(CollidingHashDedup(), documents(spark, rows), rows)


def test_only_skewed_prefixes_are_extended(spark):
    rows = [(n, f"the same start {random_text(n, 10)}") for n in range(60)]
    skewed_prefixes = SubstringDedup(group_size=20).crowded_prefixes(
        documents(spark, rows)
    )
    assert [len(level) for level in skewed_prefixes] == [1, 1]


def test_prefix_skew_is_relative_to_pass_size(spark):
    rows = [
        (n, f"{'often' if n % 9 == 0 else n} {random_text(n, 12)}")
        for n in range(12_000)
    ]
    docs_df = documents(spark, rows)
    assert SubstringDedup().crowded_prefixes(docs_df, waves=1) == []
    assert [
        len(level) for level in SubstringDedup().crowded_prefixes(docs_df, waves=4)
    ] == [1]


def test_group_size_is_respected_when_skewed_prefixes_exceed_cap(spark, monkeypatch):
    monkeypatch.setattr(repeats, "MAX_CROWDED_KEYS", 2)
    rows = [(n, f"start{n % 10} and then {random_text(n, 10)}") for n in range(300)]
    dedup = SubstringDedup(group_size=5)
    skewed_prefixes = dedup.crowded_prefixes(documents(spark, rows))
    assert all(len(level) <= 2 for level in skewed_prefixes)
    _, subtrees = dedup._leaves(
        TextBuffer([text.encode() for _, text in rows]), skewed_prefixes
    )
    assert max(Counter(subtrees.tolist()).values()) <= dedup.group_size


def test_prefix_free_parse_round_trips_with_compact_sorted_dictionary(spark):
    texts = {n: f"{n} {random_text(1, 400)} {n}".encode() for n in range(50)}
    segments_df = spark.createDataFrame(texts.items(), "stretch long, text binary")
    parsed = PrefixFreeParse.of(
        segments_df.selectExpr("*", "1L AS copies"), phrase_bytes=24
    )
    dictionary = {
        entry.rank: bytes(entry.phrase) for entry in parsed.dictionary.collect()
    }
    assert [dictionary[rank] for rank in sorted(dictionary)] == sorted(
        set(dictionary.values())
    )
    assert sum(map(len, dictionary.values())) < sum(map(len, texts.values())) / 8
    reconstructed = dict.fromkeys(texts, b"")
    for phrase in parsed.parse.orderBy("start", "size").collect():
        reconstructed[phrase.stretch] = (
            reconstructed[phrase.stretch][: phrase.start] + dictionary[phrase.rank]
        )
    assert reconstructed == texts


def test_byte_dedup_handles_near_duplicate_windows_in_two_letter_alphabet(spark):
    rng = random.Random(7)
    rows = [
        (n, "".join(rng.choices("ab", [9, 1], k=rng.randrange(400)))) for n in range(80)
    ]
    assert_byte_dedup_matches(
        SuffixArrayDedup(min_bytes=45, phrase_bytes=3), documents(spark, rows), rows
    )


def test_phrases_reconstruct_text_and_have_prefix_free_suffixes():
    text = random_text(1, 2000, vocabulary=3).encode()
    buffer = TextBuffer([text])
    first, *rest = buffer.slices(prefix_free.split_phrases(buffer, 32)).to_pylist()
    assert first + b"".join(phrase[TRIGGER_BYTES:] for phrase in rest) == text
    suffixes = sorted(
        {p[i:] for p in rest[:-1] for i in range(1, len(p) - TRIGGER_BYTES + 1)}
    )
    assert suffixes and not any(b.startswith(a) for a, b in zip(suffixes, suffixes[1:]))


def test_remove_preserves_utf8_boundaries_and_drops_emptied_documents(spark):
    passage = random_text(1, 60)
    rows = [
        (1, f"é{passage}é", 0),
        (2, f"ũ{passage}è", 0),
        (3, passage, 0),
        (4, None, 7),
    ]
    deduped_df = SuffixArrayDedup().remove(documents(spark, rows, "n_chars long"))
    assert sorted_rows(deduped_df) == [(1, "éé", 2), (2, "ũè", 2), (4, None, 7)]

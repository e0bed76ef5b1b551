import re
from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st

from tests.llm.corpora import (
    edge_case_rows,
    documents,
    random_text,
    sample_rows,
    sorted_rows,
    with_conflicting_columns,
)
from viewledger.llm import queries, window_routing
from viewledger.llm.decontamination import Decontamination, SuffixAutomaton


def tokenize(text: str | None) -> tuple:
    return tuple(re.findall(b"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index[words[start : start + 13]].add(
                "" if item_id is None else str(item_id)
            )
    results = []
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        spans = [
            (n, n + size) for size in ngram_sizes for n in range(len(words) - size + 1)
        ]
        spans = [
            (start, end) for start, end in spans if words[start:end] in ngram_index
        ]
        n_hit = len({n for span in spans for n in range(*span)})
        matched_ids = sorted(
            {item for start, end in spans for item in ngram_index[words[start:end]]}
        )
        results.append(
            (doc_id, len(words), n_hit, matched_ids, 20 * n_hit >= max(len(words), 1))
        )
    return results


def benchmark(spark, items: list[tuple]):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(2)


def test_overlap_matches_brute_force_on_sample_corpus(spark, test_data):
    rows = sample_rows(test_data, "documents", "doc_id", "text")
    items = sample_rows(test_data, "benchmark", "item_id", "text")
    expected = [
        (
            *counts,
            len(matched_ids),
            sha256(",".join(matched_ids).encode()).hexdigest(),
            contaminated,
        )
        for *counts, matched_ids, contaminated in brute_force(rows, items)
    ]
    assert any(row[-1] for row in expected)
    actual_df = queries.benchmark_overlap(spark, test_data / "sf0.01").drop(
        "longest_match"
    )
    assert sorted_rows(actual_df) == sorted_rows(expected)


@trials(deadline=None, max_examples=300)
@given(st.lists(st.text("abc", max_size=9), max_size=5), st.text("abcd", max_size=25))
def test_automaton_finds_all_matching_ngrams_and_longest_match(items, text):
    automaton = SuffixAutomaton(
        [(item, " ".join(item).encode()) for item in items], window=4
    )
    expected = {
        (
            start,
            end,
            max(end - n for n in range(end) if any(text[n:end] in i for i in items)),
            item,
        )
        for item in filter(None, items)
        for start, end in enumerate(range(min(len(item), 4), len(text) + 1))
        if text[start:end] in item
    }
    hits = automaton.stream([letter.encode() for letter in text])
    assert {(*hit, item) for *hit, item_ids in hits for item in item_ids} == expected


BENCHMARK_ITEMS = [
    (10, random_text(1, 80).replace(" ", ", ")),
    (9, " ".join(random_text(1, 80).split()[5:18])),
    (9, "One!"),
    (None, "AB ab ab"),
    (3, None),
    (4, "..."),
    (5, random_text(4, 12)),
    (5, random_text(4, 12)),
]


@pytest.mark.parametrize(
    ("rows", "items", "automaton_bytes"),
    [
        (edge_case_rows(), BENCHMARK_ITEMS, 10**6),
        (edge_case_rows(), BENCHMARK_ITEMS, 60),
        ([], BENCHMARK_ITEMS, 999),
        ([(1, None)], [], 9),
        ([(1, "a word")], [(1, "." * 50)], 9),
    ],
    ids=["awkward", "several automata", "no documents", "no items", "no item words"],
)
def test_handles_edge_cases_and_conflicting_columns(
    spark, rows, items, automaton_bytes
):
    docs = with_conflicting_columns(documents(spark, rows))
    overlap_df = Decontamination(automaton_bytes=automaton_bytes).find(
        docs, benchmark(spark, items)
    )
    actual_df = overlap_df.select(
        "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    )
    assert sorted_rows(actual_df) == sorted_rows(brute_force(rows, items))


def test_sharding_preserves_results_without_extra_scans(spark, monkeypatch):
    monkeypatch.setattr(window_routing, "MAX_FILTER_CELLS", 40)
    monkeypatch.setattr(window_routing, "RUN_BYTES_PER_LANE", 900)
    items = [(n, random_text(n, 4 + n % 30)) for n in range(100)]
    rows = [
        (n, f"{random_text(500 + n, 20)} {items[n][1][n % 2 :]} {items[29][1]}")
        for n in range(60)
    ]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = documents(spark, rows)
    single_shard_rows = sorted_rows(
        Decontamination().find(docs, benchmark(spark, items))
    )
    docs = docs.mapInArrow(count_rows, docs.schema)
    multi_shard_df = Decontamination(automaton_bytes=400).find(
        docs, benchmark(spark, items)
    )
    assert sorted_rows(multi_shard_df) == single_shard_rows
    # The corpus is scanned twice: once to find matches and once to join them back.
    assert rows_read.value == 2 * len(rows)


def test_drops_contaminated_documents_and_removes_long_matches(spark):
    long_item = random_text(1, 51)
    short_item = random_text(2, 13)
    rows = [
        (1, f"{short_item} {random_text(3, 247)}"),
        (2, f"{short_item} {random_text(3, 248)}"),
        (3, f"Ünder ({long_item}) {random_text(4, 1100)}"),
        (4, None),
    ]
    cleaned_df = Decontamination().remove(
        documents(spark, rows), benchmark(spark, [(1, long_item), (2, short_item)])
    )
    assert sorted_rows(cleaned_df) == [
        rows[1],
        (3, f"Ünder () {random_text(4, 1100)}"),
        rows[3],
    ]

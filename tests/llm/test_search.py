"""Compare BM25 top-k search with a reference that scores every document for every query."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    edge_case_rows,
    documents,
    random_text,
    sample_rows,
    sorted_rows,
    with_conflicting_columns,
)
from viewledger.llm import queries, search
from viewledger.llm.search import SearchIndex
from viewledger.llm.treap import TreapSearcher, TopKResults, Treap

TERM_PATTERN = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def count_terms(text: str | None) -> Counter:
    return Counter(TERM_PATTERN.findall((text or "").encode().lower()))


def reference_bm25_ranking(
    rows, items, limit: int = 10, k1: int = 8, b: int = 90
) -> list[tuple]:
    docs = [(doc_id, terms) for doc_id, text in rows if (terms := count_terms(text))]
    doc_freqs = Counter(term for _, terms in docs for term in terms)
    n_docs = len(docs)
    n_terms = sum(terms.total() for _, terms in docs)
    idf = {
        t: int(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
        for t, n in doc_freqs.items()
    }
    length_norms = [
        100 - b + b * terms.total() * n_docs // n_terms for _, terms in docs
    ]
    result = []
    for item_id, text in items:
        query_terms, scored_docs = count_terms(text).keys(), []
        for (doc_id, tf), norm in zip(docs, length_norms):
            term_scores = (
                idf[t] * (10**9 * tf[t] // (1000 * tf[t] + k1 * norm))
                for t in query_terms & tf
            )
            scored_docs.append((-sum(term_scores), doc_id is None, doc_id))
        top_k = enumerate(sorted(scored_docs)[:limit], 1)
        result += [
            (item_id, rank, doc_id, -score)
            for rank, (score, _, doc_id) in top_k
            if score
        ]
    return sorted_rows(result)


def make_items_df(spark, items):
    return spark.createDataFrame(items, "item_id string, text string").coalesce(2)


def top_k_columns(
    matrix: np.ndarray, weights: np.ndarray, limit: int
) -> tuple[list, int]:
    rows, columns = np.nonzero(matrix)
    searcher = TreapSearcher(
        Treap.of(rows, columns, matrix[rows, columns]), np.arange(matrix.shape[1])
    )
    top_k = TopKResults(
        limit, np.zeros(len(weights), np.int64), np.full(len(weights), -1)
    )
    query_ids, term_ids = np.nonzero(weights * matrix.any(axis=1))
    n_expanded = searcher.search(
        query_ids, term_ids, weights[query_ids, term_ids], top_k
    )
    return list(zip(top_k.queries, top_k.scores, top_k.doc_ids)), n_expanded


@settings(max_examples=200, deadline=None, database=None)
@given(st.integers(0, 2**32), st.integers(1, 40), st.integers(1, 90), st.integers(1, 5))
def test_treap_search_finds_top_k_columns_of_any_matrix(seed, n_terms, n_docs, limit):
    rng = np.random.default_rng(seed)
    is_nonzero = rng.random((n_terms, n_docs)) < rng.random((n_terms, 1)) ** 2
    matrix = rng.integers(1, rng.choice([3, 10**6]), (n_terms, n_docs)) * is_nonzero
    matrix[0, 0] = 1
    weights = rng.integers(0, 3, (4, n_terms))
    expected = [
        (query, scores[column], column)
        for query, scores in enumerate(weights @ matrix)
        for column in np.argsort(-scores, kind="stable")[:limit]
        if scores[column]
    ]
    assert top_k_columns(matrix, weights, limit)[0] == expected


def test_treap_search_prunes_ranges_that_cannot_reach_top_k():
    matrix = np.ones((8, 4096), np.int64)
    matrix[:, 3000] = 100
    results, n_expanded = top_k_columns(matrix, np.ones((1, 8), np.int64), 1)
    assert results == [(0, 800, 3000)] and n_expanded == 12


def test_best_matches_match_reference_on_sample_corpus(spark, test_data):
    result_df = queries.best_matches(spark, str(test_data / "sf0.01"))
    assert result_df.dtypes[1:] == [
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert sorted_rows(result_df) == reference_bm25_ranking(
        sample_rows(test_data, "documents", "doc_id", "text"),
        sample_rows(test_data, "benchmark", "item_id", "text"),
    )


def test_handles_edge_case_documents_and_queries(spark):
    rows = edge_case_rows()
    items = [(doc_id and str(doc_id), text) for doc_id, text in rows] + [
        ("unknown", "nowhere ?")
    ]
    index = SearchIndex.build(with_conflicting_columns(documents(spark, rows)))
    result_df = index.search(
        with_conflicting_columns(make_items_df(spark, items)), limit=8
    )
    assert sorted_rows(result_df) == reference_bm25_ranking(rows, items, 8)


def test_ranking_is_independent_of_sharding_and_batching(spark, monkeypatch, tmp_path):
    for name, value in {
        "SHARD_DOCUMENTS": 9,
        "WAVE_GROWTH": 2,
        "PATHS_AT_ONCE": 8,
    }.items():
        monkeypatch.setattr(search, name, value)
    duplicate_text = random_text(0, 30, vocabulary=40)
    rows = [
        (n * 37 % 601, random_text(n, n % 50, 40) if n % 3 else duplicate_text)
        for n in range(600)
    ]
    items = [(str(n), random_text(n, n % 7 + 1, vocabulary=40)) for n in range(20)]
    SearchIndex.build(documents(spark, rows), str(tmp_path), k1_tenths=12, b_percent=75)
    assert len(list(tmp_path.glob("shards/wave=*"))) == search.MAX_WAVES
    result_df = SearchIndex.open(spark, str(tmp_path)).search(
        make_items_df(spark, items), 5, 500
    )
    assert sorted_rows(result_df) == reference_bm25_ranking(rows, items, 5, k1=12, b=75)


@pytest.mark.parametrize(
    ("rows", "items"),
    [
        ([], [("a", "word")]),
        ([(1, None), (2, "...")], [("a", "word")]),
        ([(1, "word")], []),
        ([(n, "everywhere") for n in range(600)], [("weightless", "everywhere")]),
    ],
)
def test_returns_no_rows_for_empty_input_or_zero_idf(spark, rows, items):
    assert (
        SearchIndex.build(documents(spark, rows))
        .search(make_items_df(spark, items))
        .count()
        == 0
    )

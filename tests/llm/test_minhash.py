import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    edge_case_rows,
    documents,
    random_text,
    sample_rows,
    sorted_rows,
    with_conflicting_columns,
)
from viewledger.llm import queries
from viewledger.llm.minhash import MinHashDedup


def brute_force(rows: list[tuple]) -> list[tuple]:
    shingle_sets = []
    inverted_index = defaultdict(list)
    clusters = [{n} for n in range(len(rows))]
    for index, (_, text) in enumerate(rows):
        words = tuple((text or "").encode().lower().split())
        shingle_sets.append(
            {words[i : i + 5] for i in range(max(len(words) - 4, bool(words)))}
        )
        for other, overlap in Counter(
            n for shingle in shingle_sets[-1] for n in inverted_index[shingle]
        ).items():
            if 100 * overlap >= 75 * (
                len(shingle_sets[-1]) + len(shingle_sets[other]) - overlap
            ):
                merged = clusters[index] | clusters[other]
                for member in merged:
                    clusters[member] = merged
        for shingle in shingle_sets[-1]:
            inverted_index[shingle].append(index)
    min_ids = [
        min({rows[n][0] for n in members} - {None}, default=None)
        for members in clusters
    ]
    return [
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for (doc_id, _), shingles, min_id in zip(rows, shingle_sets, min_ids)
    ]


def test_near_duplicates_match_brute_force_on_sample_corpus(spark, test_data):
    expected = brute_force(sample_rows(test_data, "documents", "doc_id", "text"))
    assert sorted_rows(
        queries.near_duplicates(spark, test_data / "sf0.01")
    ) == sorted_rows(expected)


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["awkward", "none"])
def test_handles_edge_case_rows_and_conflicting_columns(spark, rows):
    docs_df = with_conflicting_columns(documents(spark, rows))
    expected = brute_force(rows)
    assert sorted_rows(MinHashDedup().groups(docs_df)) == sorted_rows(expected)
    deduped_df = MinHashDedup().remove(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected_rows = {row for row, result in zip(rows, expected) if result[3]}
    assert sorted_rows(deduped_df.select("doc_id", "text")) == sorted_rows(
        expected_rows
    )


def test_clusters_transitive_chains_and_pairs_near_threshold(spark):
    rng = random.Random(1)
    words = random_text(1, 900).split()
    at_threshold = [words[start : start + 74] for start in range(0, 400, 10)]
    below_threshold = [words[start : start + 74] for start in range(500, 800, 11)]
    short_pairs = [
        random_text(100 + n, 8).split()[: rng.choice([7, 8])]
        for n in range(30)
        for _ in range(2)
    ]
    texts = [
        " ".join(doc_words)
        for doc_words in at_threshold + below_threshold + short_pairs
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    assert sorted_rows(MinHashDedup().groups(documents(spark, rows))) == sorted_rows(
        brute_force(rows)
    )


def test_links_bucket_members_dissimilar_to_representative(spark):
    """With one bin, all texts containing the minimum-hash shingle fall into the same LSH bucket."""
    dedup = MinHashDedup(bands=1, bins_per_band=1)
    passages = [random_text(-n, 60) for n in range(200, 230)]
    passage = passages[
        dedup.signatures(dedup.shingle_sets(pa.array(passages))).argmin()
    ]
    texts = [
        f"{passage} {random_text(n // 2, 25 + n // 2)} end{n}" for n in range(4, 160)
    ]
    min_hashes = dedup.signatures(dedup.shingle_sets(pa.array([passage, *texts])))[:, 0]
    rows = [
        (n, text) for n, text in enumerate(texts) if min_hashes[n + 1] == min_hashes[0]
    ]
    assert len(rows) > 40
    assert sorted_rows(dedup.groups(documents(spark, rows))) == sorted_rows(
        brute_force(rows)
    )


def test_clusters_document_variants_near_threshold(spark):
    rng = random.Random(2)
    base_words = random_text(3, 100).split()
    edits = [
        dict.fromkeys(rng.sample(range(100), rng.randint(2, 5)), "the")
        for _ in range(400)
    ]
    rows = [
        (n, " ".join((dict(enumerate(base_words)) | doc_edits).values()))
        for n, doc_edits in enumerate(edits)
    ]
    expected = brute_force(rows)
    assert 20 < sum(is_kept for *_, is_kept in expected) < 300
    assert sorted_rows(MinHashDedup().groups(documents(spark, rows))) == sorted_rows(
        expected
    )


def test_templated_pages_need_few_exact_comparisons(spark, monkeypatch):
    rng = random.Random(3)
    template = random_text(4, 300).split()
    comparison_counts = []
    original_confirmed = MinHashDedup._confirmed

    def confirmed_spy(dedup, edges, shingle_sets):
        comparison_counts.append(edges.count())
        return original_confirmed(dedup, edges, shingle_sets)

    def make_page() -> str:
        slots = {
            position: f"{rng.choice('ab')}{position}" for position in range(5, 300, 10)
        }
        return " ".join((dict(enumerate(template)) | slots).values())

    monkeypatch.setattr(MinHashDedup, "_confirmed", confirmed_spy)
    rows = [(n, make_page()) for n in range(500)]
    assert sorted_rows(MinHashDedup().groups(documents(spark, rows))) == sorted_rows(
        brute_force(rows)
    )
    assert sum(comparison_counts) < 20 * len(rows)


def test_handles_shared_passage_and_large_near_duplicate_cluster(spark):
    passage = random_text(1, 60)
    article = random_text(2, 200)
    texts = [f"{passage} {random_text(100 + n, n % 50)}" for n in range(300)]
    rows = list(enumerate(texts + [f"{article} {n % 150}" for n in range(300)]))
    assert sorted_rows(MinHashDedup().groups(documents(spark, rows))) == sorted_rows(
        brute_force(rows)
    )


@pytest.mark.parametrize("shingles", [6, 60, 3000])
def test_signatures_estimate_jaccard_similarity_at_any_set_size(shingles):
    dedup, estimates = MinHashDedup(), []
    for seed in range(60):
        words = random_text(seed, shingles * 4 // 3 + 4).split()
        pair = [" ".join(words[: shingles + 4]), " ".join(words[-shingles - 4 :])]
        left, right = dedup.signatures(dedup.shingle_sets(pa.array(pair)))
        estimates.append(np.mean(left == right))
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.03)

import re
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    edge_case_rows,
    documents,
    random_text,
    sample_rows,
    sorted_rows,
    with_conflicting_columns,
)
from viewledger.llm import queries
from viewledger.llm.host_quality import QualityRules, extract_host

METRIC_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def brute_force(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"\S+", text, re.ASCII)
    lines = [line for line in text.split("\n") if re.search(r"\S", line, re.ASCII)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeat_positions = {
        n + offset
        for n, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    failed = len(words) < 10 or 100 * len(repeat_positions) > 20 * len(words)
    n_symbols, n_dup_lines = sum(map(text.count, "#*$%&|<>")), len(lines) - len(
        set(lines)
    )
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeat_positions),
        failed,
    )


def test_metrics_match_brute_force_on_sample_corpus(spark, test_data):
    expected = [
        brute_force(*row)
        for row in sample_rows(test_data, "documents", "doc_id", "text")
    ]
    results = queries.quality_verdicts(spark, test_data / "sf0.01").collect()
    assert sorted_rows(
        [row[name] for name in METRIC_COLUMNS] for row in results
    ) == sorted_rows(expected)
    assert not any(row.kept and row.base_failed for row in results)
    high_quality_ids = {
        n
        for n, quality in sample_rows(test_data, "labels", "doc_id", "quality")
        if quality
    }
    kept_flags = [
        row.kept
        for row in results
        if row.doc_id in high_quality_ids and not row.base_failed
    ]
    assert sum(kept_flags) >= 0.99 * len(kept_flags)


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["awkward", "none"])
def test_handles_edge_cases_and_conflicting_columns(spark, rows):
    rows = rows and rows + [(20, "a a a a a a"), (21, "x y\n \n \nx y\nx y\r")]
    docs = with_conflicting_columns(documents(spark, rows))
    quality_df = QualityRules().judge(docs, F.col("host"))
    assert sorted_rows(quality_df.select(METRIC_COLUMNS)) == sorted_rows(
        brute_force(*row) for row in rows
    )
    filtered_df = QualityRules().remove(docs, F.col("host"))
    assert filtered_df.columns == docs.columns
    assert sorted_rows(filtered_df.select("doc_id")) == sorted_rows(
        quality_df.filter("kept").select("doc_id")
    )


def test_rejects_host_only_with_sufficient_evidence(spark):
    page_counts = {f"site{n}.test": (n % 7, 30) for n in range(30)}
    page_counts |= {"spam.test": (170, 30), "unlucky.test": (3, 1), None: (90, 10)}
    pages = [
        ("junk" if n < bad else random_text(n, 30), host and f"https://WWW.{host}/{n}")
        for host, (bad, good) in page_counts.items()
        for n in range(bad + good)
    ]
    docs = documents(spark, [(n, *row) for n, row in enumerate(pages)], "url string")
    results = QualityRules().judge(docs, extract_host("url")).collect()
    kept_counts = Counter(row.host for row in results if row.kept)
    assert kept_counts == {
        host: good for host, (_, good) in page_counts.items() if host != "spam.test"
    }
    rates = {row.host: (row.host_rate, row.host_shrunk_rate) for row in results}
    assert rates["spam.test"] == pytest.approx((0.85, 0.85), abs=0.02)
    assert rates["unlucky.test"][1] < rates["unlucky.test"][0] - 0.2

    counts = {
        host: (bad, bad + good) for host, (bad, good) in page_counts.items() if host
    }
    raw_rates = [bad / n for bad, n in counts.values()]
    mean = statistics.mean(raw_rates)
    mean_inverse_n = statistics.mean(1 / n for _, n in counts.values())
    prior_strength = (1 - mean_inverse_n) / (
        statistics.variance(raw_rates) / (mean * (1 - mean)) - mean_inverse_n
    ) - 1
    shrunk_rates = {
        host: (bad + prior_strength * mean) / (n + prior_strength)
        for host, (bad, n) in counts.items()
    }
    assert {host: rates[host][1] for host in counts} == pytest.approx(shrunk_rates)


def test_rule_threshold_boundaries(spark):
    phrase = "a b c d e"
    ten_words = random_text(1, 10)
    cases = {
        random_text(1, 9): "too_short",
        ten_words: "",
        f"{phrase} {random_text(2, 40)} {phrase}": "",
        f"{phrase} {random_text(2, 39)} {phrase}": "repetitive",
        f"{ten_words}###": "",
        f"{ten_words}####": "symbols",
        f"{ten_words}\nx\nx\nx": "",
        f"{ten_words}\nx\nx\nx\nx": "repeated_lines",
    }
    quality_df = QualityRules().judge(
        documents(spark, list(enumerate(cases))), F.lit("host")
    )
    assert sorted_rows(quality_df.select("doc_id", "failed_rules")) == list(
        enumerate(cases.values())
    )

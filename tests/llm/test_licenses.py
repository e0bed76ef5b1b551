import re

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
from viewledger.llm.license_templates import TEMPLATES, Template
from viewledger.llm.licenses import LicenseScanner

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def brute_force(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(
        "[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode()
    )
    ngrams = (
        (n, " ".join(words[n : n + k]))
        for k in (2, 3)
        for n in range(len(words) - k + 1)
    )
    matches = [(n, PHRASES[ngram]) for n, ngram in ngrams if ngram in PHRASES]
    starts = [n for n, _ in matches]
    labels = sorted({label for _, label in matches})
    start_bounds = min(starts, default=None), max(starts, default=None)
    return doc_id, len(words), len(matches), *start_bounds, labels


def test_labels_match_brute_force_on_sample_corpus(spark, test_data):
    texts = dict(sample_rows(test_data, "documents", "doc_id", "text"))
    results = queries.license_labels(spark, test_data / "sf0.01").collect()
    assert len(results) == len(texts)
    for row in results:
        *counts, base_labels = brute_force(row.doc_id, texts[row.doc_id])
        assert row[:6] == (*counts, ",".join(base_labels))
        labels = row.labels.split(",") if row.labels else []
        assert labels == sorted({*labels, *base_labels}) and 0 <= row.score <= 1
        for label, pattern in (
            ("mit", r"\bMIT\W+License"),
            ("apache-2.0", r"Apache\W+License"),
        ):
            assert (label in labels) == bool(
                re.search(pattern, texts[row.doc_id], re.IGNORECASE)
            )


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["awkward", "none"])
def test_handles_edge_cases_and_conflicting_columns(spark, rows):
    rows = rows and rows + [
        (20, "cc CC-by cc by"),
        (20, "écc by all rights"),
        (21, "cc by " * 3000),
    ]
    labels_df = LicenseScanner().scan(with_conflicting_columns(documents(spark, rows)))
    assert sorted_rows(labels_df.drop("labels", "score")) == sorted_rows(
        brute_force(*r) for r in rows
    )


def test_each_template_matches_its_own_text(spark):
    rows = [
        (n, f"{random_text(n, 30)} {t.text.upper()} {random_text(n, 9)}")
        for n, t in enumerate(TEMPLATES)
    ]
    for row in LicenseScanner().scan(documents(spark, rows)).collect():
        assert TEMPLATES[row.doc_id].label in row.labels and row.score == 1


def test_match_requires_aligned_words_and_key_phrases(spark):
    cases = {
        "Apache License 2.0": ["apache-2.0"],
        "Apache License, in its Version 2.0": ["apache-2.0"],
        "Apache License, Version 1.1": [],
        f"Apache License {random_text(1, 9)} Version 2.0": [],
        "The prisoner from MIT was released under a license": [],
        "GNU Lesser General Public License": ["gpl", "lgpl"],
        f"Released under the MIT License. {random_text(2, 500)} CC0 1.0": [
            "cc0",
            "mit",
        ],
    }
    labels_df = LicenseScanner().scan(documents(spark, list(enumerate(cases))))
    assert sorted_rows(labels_df.select("doc_id", "labels")) == list(
        enumerate(cases.values())
    )


def test_detects_short_mentions_and_all_creative_commons_conditions(spark):
    cases = {
        "License: MIT": ["mit"],
        "This project uses the MIT license.": ["mit"],
        "Licensed under GPLv3": ["gpl-3.0"],
        "BSD 3-Clause License": ["bsd"],
        "Attribution-NonCommercial-NoDerivs": ["cc-by-nc", "cc-by-nd"],
        "BSD is a family of systems; see clause 3": [],
    }
    labels_df = LicenseScanner().scan(documents(spark, list(enumerate(cases))))
    assert sorted_rows(labels_df.select("doc_id", "labels")) == list(
        enumerate(cases.values())
    )


def test_indexes_template_by_rarest_words():
    scanner = LicenseScanner((Template("own", "a b c d", ("c d",)),), rare_words=2)
    postings = scanner.postings({"a": 0.1, "b": 3.0, "c": 0.2, "d": 1.0})
    expected = [("b", 1, 0.75), ("d", 3, 0.25), ("c d", 2, 0.0)]
    assert [(p.term, p.offset, p.weight) for p in postings] == expected

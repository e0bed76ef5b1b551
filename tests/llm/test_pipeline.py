from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    edge_case_rows,
    documents,
    random_text,
    with_conflicting_columns,
)


def write_corpus_dir(
    spark, corpus_dir, rows: list[tuple], benchmark_text: str, sources: int = 3
) -> str:
    rows = [
        (doc_id, text, "en", f"s{(doc_id or 0) % sources}", text and len(text) or 0)
        for doc_id, text in rows
    ]
    docs_df = documents(spark, rows, "lang string, source string, n_chars long")
    with_conflicting_columns(docs_df).write.parquet(f"{corpus_dir}/documents.parquet")
    benchmark_df = spark.createDataFrame(
        [(1, benchmark_text)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_changes_only_targeted_documents(spark, tmp_path):
    passage = random_text(901, 60)
    benchmark_text = random_text(902, 30)
    texts = {n: random_text(n, 150) for n in range(30)} | {
        40: "too short",
        41: None,
        50: random_text(1, 150),
        51: random_text(2, 150) + " and more",
        60: f"{random_text(60, 90)}({passage})",
        61: f"[{passage}]{random_text(61, 90)}",
        70: f"{random_text(70, 100)} {benchmark_text}",
    }
    corpus_dir = write_corpus_dir(spark, tmp_path, list(texts.items()), benchmark_text)
    expected_changes = [([40, 41], {}), ([50, 51], {}), ([], {60, 61}), ([70], {})]
    docs_df = input_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    for (name, stage), (dropped_ids, trimmed_ids) in zip(
        corpus_pipeline.STAGES, expected_changes
    ):
        stage(spark, docs_df, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        docs_df = spark.read.parquet(f"{corpus_dir}/{name}")
        texts = {
            doc_id: text.replace(passage, "") if doc_id in trimmed_ids else text
            for doc_id, text in texts.items()
            if doc_id not in dropped_ids
        }
        assert docs_df.schema == input_df.schema
        actual = sorted(docs_df.select("doc_id", "text", "n_chars").collect())
        assert actual == [(doc_id, text, len(text)) for doc_id, text in texts.items()]

    mixed_rows = corpus_pipeline.mix_sources(spark, docs_df, corpus_dir).collect()
    assert [row.position for row in mixed_rows] == sorted(
        row.position for row in mixed_rows
    )
    assert all(row.text == texts[row.doc_id] for row in mixed_rows)
    source_counts = Counter(row.source for row in mixed_rows)
    assert [source_counts[f"s{n}"] for n in range(3)] == pytest.approx(
        [32 / 6, 32 / 3, 32 / 2], abs=1.5
    )


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["awkward", "none"])
def test_handles_edge_case_rows_and_empty_input(spark, tmp_path, rows):
    corpus_dir = write_corpus_dir(spark, tmp_path, rows, random_text(8, 20), sources=1)
    mixed_rows = corpus_pipeline.run(spark, corpus_dir).collect()
    first_epoch_counts = Counter(row.doc_id for row in mixed_rows if row.epoch == 0)
    assert first_epoch_counts == ({None: 1, -8: 1, 6: 2, 7: 1, 13: 1} if rows else {})

"""Check that rows with a null ID get independent results, even when their 32-bit text hashes collide."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import documents, random_text, sorted_rows
from viewledger.llm.decontamination import Decontamination
from viewledger.llm.minhash import MinHashDedup
from viewledger.llm.suffix_array import SuffixArrayDedup
from viewledger.llm.suffix_tree import SubstringDedup


@pytest.fixture(scope="module")
def twins(spark) -> tuple[str, str]:
    """Return a clean text and a repetitive text with the same 32-bit hash."""
    clean_df, repetitive_df = (
        spark.range(300_000).select(F.concat("id", F.lit(f" {body}")).alias(name))
        for name, body in (
            ("sound", random_text(1, 70)),
            ("repetitive", f"{random_text(2, 50)} " * 3),
        )
    )
    return (
        clean_df.join(repetitive_df, F.hash("sound") == F.hash("repetitive"))
        .sort("sound")
        .first()
    )


@pytest.fixture
def docs(spark, twins):
    return documents(spark, [(None, text, "web") for text in twins], "source string")


def test_quality_filter_drops_only_repetitive_row(spark, docs, twins):
    other_docs_df = documents(
        spark, [(n, random_text(10 + n, 50), "web") for n in range(9)], "source string"
    )
    filtered_df = corpus_pipeline.drop_low_quality(spark, docs.union(other_docs_df), "")
    assert sorted_rows(filtered_df.filter("doc_id IS NULL").select("text")) == [
        (twins[0],)
    ]


def test_minhash_dedup_keeps_both_rows(docs):
    assert sorted_rows(MinHashDedup().remove(docs)) == sorted_rows(docs)


@pytest.mark.parametrize(
    "dedup", [SuffixArrayDedup(), SubstringDedup()], ids=["bytes", "words"]
)
def test_substring_dedup_removes_text_only_from_duplicated_row(
    spark, docs, twins, dedup
):
    result_df = dedup.find(
        docs.union(documents(spark, [(1, twins[1], "web")], "source string"))
    )
    span_counts_df = result_df.filter("doc_id IS NULL").selectExpr(
        "text", "size(removed)"
    )
    assert dict(span_counts_df.collect()) == {twins[0]: 0, twins[1]: 1}


def test_decontamination_flags_only_row_in_sharded_benchmark(spark, docs, twins):
    benchmark_df = spark.createDataFrame([(1, twins[1])], "item_id long, text string")
    result_df = Decontamination(automaton_bytes=300).find(docs, benchmark_df)
    assert dict(result_df.select("text", "contaminated").collect()) == dict(
        zip(twins, (False, True))
    )

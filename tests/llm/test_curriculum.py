from collections import Counter

import pytest
from pyspark.errors import PySparkException

from tests.llm.corpora import (
    edge_case_rows,
    documents,
    sample_rows,
    sorted_rows,
    with_conflicting_columns,
)
from viewledger.llm import queries
from viewledger.llm.curriculum import Curriculum, assign_schedules_round_robin
from viewledger.llm.documents import word_count


def reference_targets(source_sizes: dict) -> dict:
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: n % 3 + 1 for n, source in enumerate(sources)}
    capped_targets = {}
    while True:
        size_per_weight = (
            sum(source_sizes.values()) - sum(capped_targets.values())
        ) / sum(weights.values())
        if not (
            over_cap := [
                source
                for source in weights
                if size_per_weight * weights[source] > 3 * source_sizes[source]
            ]
        ):
            return capped_targets | {
                source: size_per_weight * weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped_targets[source] = 3 * source_sizes[source]
            del weights[source]


def assert_valid_plan(plan: list, rows: list[tuple]) -> None:
    assert sorted_rows(
        (row.doc_id, row.source, row.size) for row in plan
    ) == sorted_rows(rows)
    source_sizes = Counter()
    for _, source, size in rows:
        source_sizes[source] += size or 0
    for source, target in reference_targets(source_sizes).items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            (r.source_size, r.target) == (source_sizes[source], pytest.approx(target))
            for r in source_rows
        )
        assert (
            abs(sum(r.taken for r in source_rows) - target)
            <= max(r.size or 0 for r in source_rows) / 2 + 1e-6
        )
        assert all(
            r.taken in [n * (r.size or 0) for n in range(4)] for r in source_rows
        )


def make_sizes_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id long, source string, size long")


def test_source_mix_matches_reference_on_sample_corpus(spark, test_data):
    rows = sample_rows(test_data, "documents", "doc_id", "source", "text")
    plan = queries.source_mix(spark, test_data / "sf0.01").collect()
    assert_valid_plan(
        plan, [(n, source, len(text.encode().split())) for n, source, text in rows]
    )


def test_plan_applies_cascading_caps_regardless_of_partitioning(spark):
    doc_counts = {"B": 400, "a": 2, "b": 30, "": 20, "～": 60, "😀": 9, None: 25}
    rows = [
        (n, source, 5 + n % 9)
        for source, count in doc_counts.items()
        for n in range(count)
    ]
    rows += [(1, "hollow", 0), (2, "hollow", None)]
    docs = make_sizes_df(spark, rows)
    schedules = assign_schedules_round_robin(docs, queries.SCHEDULES)
    plan = Curriculum().plan(docs, schedules).collect()
    assert_valid_plan(plan, rows)
    assert sorted_rows(
        Curriculum().plan(docs.repartition(5), schedules)
    ) == sorted_rows(plan)


def test_mix_follows_source_weight_schedules(spark):
    docs = make_sizes_df(spark, [(n, "abcd"[n % 4], 10) for n in range(2400)])
    weights = [("a", [2.0, 0.0]), ("b", [0.0, 0.0, 4.0]), ("c", [1.0])]
    schedules = spark.createDataFrame(weights, "source string, weights array<double>")
    mixed_rows = Curriculum().mix(docs, schedules).collect()
    assert [row.position for row in mixed_rows] == sorted(
        row.position for row in mixed_rows
    )
    for t in (0.25, 0.5, 0.8, 1.0):
        source_counts = Counter(row.source for row in mixed_rows if row.position <= t)
        areas = {"a": 2 * t - t * t, "b": 4 * max(t - 0.5, 0) ** 2, "c": t, "d": 0}
        assert all(
            abs(source_counts[source] - 800 * area) <= 0.51
            for source, area in areas.items()
        )
    assert [row.epoch for row in mixed_rows if row.source == "c"] == [0] * 600 + [
        1
    ] * 200


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["awkward", "none"])
def test_handles_edge_cases_and_conflicting_columns(spark, rows):
    docs = with_conflicting_columns(
        documents(spark, [(*row, None) for row in rows], "source string")
    )
    docs = docs.withColumn("size", word_count())
    mixed_df = Curriculum().mix(
        docs, assign_schedules_round_robin(docs, queries.SCHEDULES)
    )
    assert mixed_df.columns == [*docs.columns, "epoch", "position"]
    non_blank_rows = [row for row in rows if (row[1] or "").split()]
    assert sorted_rows(mixed_df.select("doc_id", "text")) == sorted_rows(non_blank_rows)


def test_rejects_negative_weight(spark):
    schedules = spark.createDataFrame(
        [("a", [1.0, -1.0])], "source string, weights array<double>"
    )
    with pytest.raises(PySparkException, match="exactly one schedule"):
        Curriculum().plan(make_sizes_df(spark, [(1, "a", 1)]), schedules).collect()

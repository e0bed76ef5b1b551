"""Test sketches against exact counts and evaluate models on held-out days."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import at, frame, march_date, row, traffic
from tests.comparing import collect_sorted_rows
from tests.odd_data import EdgeCaseGenerator
from viewledger.models import clusters, decay, forecast, queries, sketches, subscribers
from viewledger.operators.snapshots import video_days
from viewledger.schemas import ANALYTICS, METADATA, STATS, TRAFFIC
from viewledger.sources.dataset import read_table, read_tables


@pytest.fixture(scope="module")
def realistic(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory) -> str:
    return EdgeCaseGenerator(seed=3).write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["realistic", "awkward"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_active_video_estimates_are_within_five_percent(spark, folder):
    viewed_df = read_table(spark, folder, TRAFFIC).filter("views > 0")
    viewed_rows = collect_sorted_rows(
        viewed_df, "traffic_source_type", "snapshot_date", "video_id"
    )
    estimates = collect_sorted_rows(queries.approx_active_videos(spark, folder))
    assert [values[:2] for values in estimates] == list(
        dict.fromkeys(v[:2] for v in viewed_rows)
    )
    for source, day, *counts in estimates:
        ages = [
            ((day - d).days, video_id) for s, d, video_id in viewed_rows if s == source
        ]
        for days, estimate in zip(sketches.REACH_PERIODS, counts, strict=True):
            exact = len({video_id for age, video_id in ages if 0 <= age < days})
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_merged_high_cardinality_sketches_are_within_five_percent(spark):
    df = spark.range(700_000).selectExpr(
        "'S' AS traffic_source_type",
        "date_add('2025-03-01', int(id DIV 100000)) AS snapshot_date",
        "string(id % 250000) AS video_id",
        "1 AS views",
    )
    *_, daily_count, weekly_count, _ = collect_sorted_rows(
        sketches.active_videos(sketches.reach_sketches(df))
    )[-1]
    assert (daily_count, weekly_count) == pytest.approx((100_000, 250_000), rel=0.05)


def test_approx_quantiles_are_group_values_within_rank_tolerance(spark, folder):
    video_days_df = video_days(*read_tables(spark, folder, METADATA, STATS)).filter(
        "view_count IS NOT NULL"
    )
    views_by_group = {}
    for day, video_type, views in collect_sorted_rows(
        video_days_df, "snapshot_date", "video_type", "view_count"
    ):
        views_by_group.setdefault((day, video_type), []).append(views)
    estimates = collect_sorted_rows(queries.approx_view_quantiles(spark, folder))
    assert len(estimates) == len(views_by_group)
    for day, video_type, count, *quantiles in estimates:
        views = views_by_group[day, video_type]
        assert count == len(views) and set(quantiles) <= set(views)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert bisect_left(views, value) <= (probability + 0.005) * count
            assert bisect_right(views, value) >= (probability - 0.005) * count


def assert_frequent_tags(metadata_df) -> None:
    tag_strings = [text for (text,) in collect_sorted_rows(metadata_df, "tags") if text]
    exact = Counter(
        t
        for text in tag_strings
        for t in {p.strip(" ").lower() for p in text.split(",")}
    )
    del exact[""]
    total = exact.total()
    estimates = dict(collect_sorted_rows(sketches.frequent_tags(metadata_df)))
    assert estimates
    assert {tag for tag, count in exact.items() if count >= 0.005 * total} <= set(
        estimates
    )
    for tag, estimate in estimates.items():
        assert (
            exact[tag] >= 0.004 * total and abs(estimate - exact[tag]) <= 0.001 * total
        )


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_frequent_tags_handles_empty_partitions(spark, settings, folder, adaptive):
    settings({"spark.sql.adaptive.enabled": adaptive})
    assert_frequent_tags(read_table(spark, folder, METADATA))


def test_frequent_tags_when_cardinality_exceeds_sketch_capacity(spark):
    tags_expr = "concat('rare', id, ',common', IF(id % 2 = 0, id % 90, 1000 + id % 140)) AS tags"
    assert_frequent_tags(spark.range(300_000).selectExpr(tags_expr))


def test_decay_fit_recovers_power_law_and_constant_series(spark):
    def make_series(video_id: str, gains: list[int]) -> list[dict]:
        return [
            row(video_id, day, view_count=sum(gains[:day]))
            for day in range(len(gains) + 1)
        ]

    stats = make_series(
        "fading", [3600 // age**2 for age in range(1, 7)]
    ) + make_series("flat", [7] * 5)
    stats += make_series("young", [5, 4, 3, 2])
    metadata = [
        row(video_id, 1, published_at=at(1, 9))
        for video_id in ("fading", "flat", "young")
    ]
    fits_df = decay.view_decay_fit(
        frame(spark, STATS, stats), frame(spark, METADATA, metadata)
    )
    power_law_fit, constant_fit = collect_sorted_rows(fits_df)
    assert power_law_fit == pytest.approx(("fading", 6, -2, math.log(3600), 1))
    assert constant_fit == pytest.approx(("flat", 5, 0, math.log(7), None))


def test_clusters_are_compact_deterministic_and_reloadable(spark, realistic, tmp_path):
    traffic_df = read_table(spark, realistic, TRAFFIC)
    clustered = collect_sorted_rows(
        clusters.cluster_traffic_mixes(traffic_df, str(tmp_path))
    )
    _, _, labels, distances = map(np.array, zip(*clustered))
    mixes = np.array(
        [
            mix
            for _, mix in collect_sorted_rows(
                clusters.traffic_mixes(traffic_df), "video_id", "mix"
            )
        ]
    )
    assert set(labels) == set(range(5))
    centroids = np.array([mixes[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((mixes[:, None] - centroids) ** 2).sum(axis=2)
    assert distances == pytest.approx(squared_distances[np.arange(len(labels)), labels])
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.99
    assert distances.sum() <= ((mixes - mixes.mean(axis=0)) ** 2).sum() / 4

    assigned_df = clusters.assign_to_saved_clusters(traffic_df, str(tmp_path))
    refit_df = clusters.cluster_traffic_mixes(
        traffic_df.repartition(5), str(tmp_path / "again")
    )
    for result_df in (assigned_df, refit_df):
        assert [
            label
            for _, label in collect_sorted_rows(result_df, "video_id", "cluster_id")
        ] == list(labels)


def test_clustering_handles_fewer_videos_than_clusters(spark, tmp_path):
    rows = [
        traffic("a", 1, None, 20),
        traffic("b", 1, "shorts", 30),
        traffic("c", 1, "SHORTS", 19),
    ]
    clustered_df = clusters.cluster_traffic_mixes(
        frame(spark, TRAFFIC, rows), str(tmp_path)
    )
    assert collect_sorted_rows(clustered_df) == [("a", 20, 0, 0.0), ("b", 30, 0, 0.0)]


def test_forecast_beats_naive_baseline_on_earlier_week(spark, realistic, tmp_path):
    tables = read_tables(spark, realistic, STATS, METADATA)
    earlier_dfs = (df.filter(F.col("snapshot_date") <= march_date(24)) for df in tables)
    forecast.train_and_test(*earlier_dfs, str(tmp_path))
    errors = spark.read.parquet(str(tmp_path / "view_forecast_errors")).first()
    assert errors.model_error < errors.baseline_error


def test_forecast_beats_naive_baseline_without_data_leakage(spark, realistic, tmp_path):
    stats_df, metadata_df = read_tables(spark, realistic, STATS, METADATA)
    predictions = collect_sorted_rows(
        forecast.train_and_test(stats_df, metadata_df, str(tmp_path))
    )
    actual, baseline, predicted = np.log1p(
        np.array([values[1:] for values in predictions])
    ).T
    errors = [np.mean((estimate - actual) ** 2) for estimate in (predicted, baseline)]
    assert errors[0] < errors[1]
    saved_errors = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "view_forecast_errors"))
    )
    assert saved_errors == [pytest.approx((len(predictions), *errors, "regression"))]

    cutoff = march_date(24)
    forecasts = {values[0]: values[-1] for values in predictions}
    saved_model_forecasts_df = forecast.forecast_next_week(
        stats_df, metadata_df, str(tmp_path), cutoff
    )
    assert (
        forecasts.items() <= dict(collect_sorted_rows(saved_model_forecasts_df)).items()
    )

    def replace_after_cutoff(df, column: str, value):
        replacement = F.when(F.col("snapshot_date") > cutoff, value).otherwise(
            F.col(column)
        )
        return df.withColumn(column, replacement)

    perturbed_predictions_df = forecast.train_and_test(
        replace_after_cutoff(stats_df, "view_count", F.col("view_count") * 3),
        replace_after_cutoff(metadata_df, "published_at", at(-5000)),
        str(tmp_path / "other"),
    )
    assert (
        dict(
            collect_sorted_rows(perturbed_predictions_df, "video_id", "predicted_gain")
        )
        == forecasts
    )


def test_subscriber_model_beats_base_rate_without_label_leakage(
    spark, realistic, tmp_path
):
    analytics_df = read_table(spark, realistic, ANALYTICS)
    scored_df = subscribers.train_and_test(analytics_df, str(tmp_path))
    labels, probability = np.array(
        collect_sorted_rows(scored_df, "gained_any", "probability"), dtype=float
    ).T
    saved_errors = spark.read.parquet(str(tmp_path / "subscriber_gain_errors")).first()
    assert saved_errors.model_error == pytest.approx(
        np.mean((probability - labels) ** 2)
    )
    assert (
        saved_errors.model_error
        <= 0.9 * labels.var()
        <= 0.9 * saved_errors.baseline_error
    )

    columns = ("video_id", "snapshot_date", "probability")
    test_df = analytics_df.filter("snapshot_date > '2025-03-24'")
    saved_model_scores_df = subscribers.score_with_saved_model(test_df, str(tmp_path))
    assert set(collect_sorted_rows(scored_df, *columns)) <= set(
        collect_sorted_rows(saved_model_scores_df, *columns)
    )

    flip_labels_expr = (
        "IF(snapshot_date > '2025-03-24', 1 - subscribers_gained, subscribers_gained)"
    )
    relabelled_df = analytics_df.withColumn(
        "subscribers_gained", F.expr(flip_labels_expr)
    )
    rescored_df = subscribers.train_and_test(relabelled_df, str(tmp_path / "other"))
    assert collect_sorted_rows(rescored_df, *columns) == collect_sorted_rows(
        scored_df, *columns
    )


def max_per_video_and_day(df, column: str) -> dict:
    rows = collect_sorted_rows(
        df.filter(f"{column} IS NOT NULL"), "video_id", "snapshot_date", column
    )
    return {(video_id, day): value for video_id, day, value in rows}


def test_forecasts_are_finite_and_include_actual_gains(spark, folder):
    views = max_per_video_and_day(read_table(spark, folder, STATS), "view_count")
    expected = []
    for video_id in sorted({video_id for video_id, _ in views}):
        prior_views, cutoff_views, final_views = (
            views.get((video_id, march_date(day))) for day in (17, 24, 31)
        )
        if cutoff_views is not None and final_views is not None:
            expected.append(
                (
                    video_id,
                    max(final_views - cutoff_views, 0),
                    max(cutoff_views - (prior_views or 0), 0),
                )
            )
    forecasts = collect_sorted_rows(queries.view_forecast(spark, folder))
    assert expected and [values[:3] for values in forecasts] == expected
    assert all(0 <= values[3] < math.inf for values in forecasts)


def test_subscriber_model_scores_every_video_day_in_last_week(spark, folder):
    subscriber_gains = max_per_video_and_day(
        read_table(spark, folder, ANALYTICS), "subscribers_gained"
    )
    expected = [
        (*key, count > 0)
        for key, count in subscriber_gains.items()
        if key[1] > march_date(24)
    ]
    scored = collect_sorted_rows(queries.subscriber_gain_model(spark, folder))
    assert expected and [values[:3] for values in scored] == expected
    assert all(0 <= values[3] <= 1 for values in scored)


def test_traffic_mixes_are_shares_of_positive_views(spark, folder):
    traffic_df = read_table(spark, folder, TRAFFIC)
    sources = (*clusters.COMMON_SOURCES, "any other")
    views = defaultdict(Counter)
    for video_id, source, count in collect_sorted_rows(
        traffic_df, "video_id", "traffic_source_type", "views"
    ):
        views[video_id][source if source in sources else "any other"] += max(
            count or 0, 0
        )
    assert collect_sorted_rows(clusters.traffic_mixes(traffic_df)) == [
        (
            video_id,
            counts.total(),
            [counts[source] / counts.total() for source in sources],
        )
        for video_id, counts in views.items()
        if counts.total() >= 20
    ]


@pytest.mark.parametrize("days", [(8, 15), (1, 8, 15)])
def test_forecast_handles_minimal_history(spark, tmp_path, days):
    stats_df = frame(spark, STATS, [row("a", day, view_count=5) for day in days])
    predictions_df = forecast.train_and_test(
        stats_df, frame(spark, METADATA, []), str(tmp_path)
    )
    assert collect_sorted_rows(predictions_df, "predicted_gain = baseline_gain") == [
        (True,)
    ]
    next_week_df = forecast.forecast_next_week(
        stats_df, frame(spark, METADATA, []), str(tmp_path), march_date(15)
    )
    assert collect_sorted_rows(next_week_df) == [("a", 0)]
    errors_df = spark.read.parquet(str(tmp_path / "view_forecast_errors"))
    assert errors_df.first().model == ("fallback" if len(days) == 2 else "regression")


@pytest.mark.parametrize(("days", "expected"), [((9,), 0.5), ((1, 2, 9), 0)])
def test_subscriber_model_handles_empty_or_all_negative_training_set(
    spark, tmp_path, days, expected
):
    analytics_df = frame(
        spark, ANALYTICS, [row("a", day, subscribers_gained=0) for day in days]
    )
    scored_df = subscribers.train_and_test(analytics_df, str(tmp_path))
    assert collect_sorted_rows(scored_df, "probability") == [
        pytest.approx((expected,), abs=0.01)
    ]
    saved_model_scores_df = subscribers.score_with_saved_model(
        analytics_df, str(tmp_path)
    )
    assert collect_sorted_rows(
        saved_model_scores_df, "max(probability)"
    ) == collect_sorted_rows(scored_df, "probability")

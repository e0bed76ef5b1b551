"""Mix data sources using weights that vary over the course of training.

A source's *schedule* lists its weights at evenly spaced points from the start of training to the
end, with linear interpolation between them. The total area under the schedule determines the
source's share of the budget. The area up to a given time is its cumulative demand: how much of its
target it must have supplied by then.

Each source is read as one shuffled stream, repeated for more epochs if needed. A document's
*position* is the time, from 0 to 1, at which cumulative demand reaches the document's midpoint in
that stream. Sorting by position interleaves the sources on schedule without a sequential pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.llm.documents import let, pack_rows, stored, unpack_rows
from viewledger.operators.groups import (
    SAMPLED_RANGE_BUCKETS,
    sampled_range_bucket,
    with_running,
)

# Each source's stream is split into 2 ** BAND_BITS hash ranges (bands) for parallel processing.
BAND_BITS = 12


@dataclass(frozen=True)
class Curriculum:
    """Allocates a total of ``budget`` times the corpus size across the sources.

    Each source is capped at ``max_epochs`` times its size, and any shortfall is redistributed to
    the others by weight. Documents are never split, so a source misses its target by at most half a
    document. The mix is deterministic for a given ``seed``, regardless of input partitioning.

    Documents require ``doc_id``, ``source`` and ``size`` (in any unit); schedules require
    ``source`` and ``weights``. A null source is treated as a regular source. Sources without a
    schedule and documents with a null or zero size are not sampled. Rows with null or duplicate
    IDs, including exact duplicates, are separate documents. Empty input produces an empty result.
    Output columns overwrite input columns of the same name.
    """

    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def plan(self, docs: DataFrame, schedules: DataFrame) -> DataFrame:
        """Add ``source_size``, ``target``, ``taken`` (sampled size) and per-copy ``positions``."""
        positioned_df = self._placed(docs, schedules)
        return unpack_rows(positioned_df, "source_size", "target", "taken", "positions")

    def mix(self, docs: DataFrame, schedules: DataFrame) -> DataFrame:
        """Return one row per sampled copy, with ``epoch`` and ``position``, in training order."""
        copies = self._placed(docs, schedules).select(
            "row", "draw", F.posexplode("positions").alias("epoch", "position")
        )
        return unpack_rows(
            copies.orderBy("position", "draw", "epoch"), "epoch", "position"
        )

    def _placed(self, docs: DataFrame, schedules: DataFrame) -> DataFrame:
        hash_columns = [
            name for name in ("doc_id", "size", "text") if name in docs.columns
        ]
        packed_df = stored(
            pack_rows(
                docs,
                origin=F.array("source"),
                size=F.greatest(F.col("size").cast("long"), F.lit(0)),
                draw=F.xxhash64(F.lit(self.seed), *hash_columns),
            )
        ).withColumn("band", F.shiftright("draw", 64 - BAND_BITS))
        bands = stored(
            packed_df.groupBy("origin", "band").agg(F.sum("size").alias("band_size"))
        )
        sources = bands.groupBy("origin").agg(F.sum("band_size").alias("source_size"))
        bands = bands.selectExpr(
            "origin",
            "band",
            "sum(band_size) OVER (PARTITION BY origin ORDER BY band) - band_size AS band_start",
        ).join(self._targets(sources, schedules), "origin")

        band_window = (
            "PARTITION BY origin, band ORDER BY draw, size ROWS UNBOUNDED PRECEDING"
        )
        midpoint = F.expr(f"band_start + sum(size) OVER ({band_window}) - size / 2")
        offsets = F.expr(f"""filter(
            transform(sequence(0, {self.max_epochs - 1}), epoch -> epoch * source_size + middle),
            supplied -> size > 0 AND supplied < target)""")
        positions = F.transform(
            offsets, lambda offset: _time_at_share(offset / F.col("target"))
        )
        return (
            packed_df.join(bands, ["origin", "band"])
            .withColumn("middle", midpoint)
            .withColumns(
                {"positions": positions, "taken": F.col("size") * F.size(offsets)}
            )
        )

    def _targets(self, sources: DataFrame, schedules: DataFrame) -> DataFrame:
        """Add each source's schedule and its ``target``, min(cap, weight * level).

        The common level is found by water-filling. Each source gives a candidate level by assuming
        that only the sources that saturate before it are capped. Incorrect candidates are always
        too low, so the true level is the maximum.
        """
        sources = stored(
            sources.join(_integrate_schedules(schedules), "origin", "left")
            .fillna({"weight": 0.0})
            .withColumn("cap", self.max_epochs * F.col("source_size"))
            .withColumn(
                "full_at", F.expr("coalesce(try_divide(cap, weight), double('inf'))")
            )
        )
        running_totals = with_running(
            sources.withColumn("corpus", F.lit(True)),
            ["corpus"],
            ["full_at", "origin"],
            sampled_range_bucket(sources, "full_at"),
            sizes=("sum", "source_size"),
            shares=("sum", "weight"),
        )
        remaining = F.expr(
            f"{self.budget}D * sizes_overall - {self.max_epochs} * (sizes - source_size)"
        )
        candidate_level = remaining / F.expr(
            "greatest(shares_overall - shares, 0) + weight"
        )
        level = running_totals.filter("weight > 0").agg(F.max(candidate_level)).scalar()
        target = F.when(
            F.col("weight") > 0, F.least("cap", level * F.col("weight"))
        ).otherwise(0.0)
        return sources.withColumn("target", target).drop("cap", "full_at")


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign schedules round-robin to the sources, sorted by code point with nulls last."""
    sources = stored(docs.select("source").distinct())
    numbered_df = with_running(
        sources.withColumn("corpus", F.lit(True)),
        ["corpus"],
        ["source NULLS LAST"],
        F.coalesce(
            sampled_range_bucket(sources, "source"), F.lit(SAMPLED_RANGE_BUCKETS + 2)
        ),
        number=("sum", "1"),
    )
    choices = F.array(
        *(F.lit([float(weight) for weight in weights]) for weights in schedules)
    )
    schedule_index = ((F.col("number") - 1) % len(schedules)).cast("int")
    return numbered_df.select("source", choices[schedule_index].alias("weights"))


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Return each source's ``knots``, cumulative ``areas`` and total area as ``weight``."""
    error_message = (
        "A source needs exactly one schedule, of one or more weights of at least 0"
    )
    validated_weights = f"""IF(count(*) = 1 AND size(first(weights)) > 0
                     AND forall(first(weights), weight -> weight >= 0),
                     first(weights), raise_error('{error_message}'))"""
    return (
        schedules.groupBy(F.array("source").alias("origin"))
        .agg(F.expr(validated_weights).cast("array<double>").alias("knots"))
        .selectExpr(
            "origin", "IF(size(knots) = 1, concat(knots, knots), knots) AS knots"
        )
        .selectExpr(
            "*",
            """aggregate(sequence(1, size(knots) - 1), array(0D), (areas, k) -> array_append(
                   areas, areas[k - 1] + (knots[k - 1] + knots[k]) / 2 / (size(knots) - 1))
               ) AS areas""",
        )
        .withColumn("weight", F.element_at("areas", -1))
    )


def _time_at_share(share: Column) -> Column:
    """Return the time when demand reaches ``share`` of its total, solving a segment's quadratic."""
    knots, areas = F.col("knots"), F.col("areas")
    target_area = share * F.col("weight")
    n_segments = F.size(knots) - 1

    def solve_segment(k: Column) -> Column:
        residual = (target_area - areas[k]) * n_segments
        discriminant = F.greatest(
            knots[k] * knots[k] + 2 * (knots[k + 1] - knots[k]) * residual, F.lit(0)
        )
        return (k + 2 * residual / (knots[k] + F.sqrt(discriminant))) / n_segments

    return let(
        F.size(F.filter(areas, lambda area: area < target_area)) - 1, solve_segment
    )

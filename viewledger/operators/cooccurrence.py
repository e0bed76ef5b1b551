"""Exact single-linkage clustering of co-occurring items by Jaccard similarity.

Generating all pairs in a set is quadratic in its size. These steps avoid that and miss no links:

* Identical sets are deduplicated and weighted, and items too rare to be linked are dropped.
* Items that occur in exactly the same sets are linked to a single representative.
* Two items are paired only if their frequencies are close enough to allow a link.
* For small sets, those pairs are counted directly, at a bounded cost per item.
* A large set generates a candidate pair only if large sets alone could link it (the prefix filter
  of Chaudhuri, Ganti and Kaushik, 2006). For all other pairs it is only probed during verification.
* Each item of a large set is first compared with the set's rarest item, which merges a dense group
  in linear time. After that, only pairs still in different groups become candidates.
* When one shared set is not enough for a link, a candidate pair must share a second. The exception
  is items in so many large sets that blocking on set pairs is too costly: for those, one is enough.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewledger.operators.components import connected_components
from viewledger.operators.groups import (
    hash_salt,
    prepare_for_skew_join,
    with_group_aggregates,
)
from viewledger.runtime import stage_as_parquet

SMALL_SET_SIZE = 64
ITEMS_PER_BLOCK = 256
# An item in at most this many large sets gets a blocking key for each pair of those sets.
PAIRED_SETS = 32

PAIR_COLUMNS = ["item", "uses", "other", "other_uses"]


@dataclass(frozen=True)
class LinkRule:
    """Links items that share at least ``min_sets`` sets and have a Jaccard index >= ``min_share``."""

    min_sets: int
    min_share: Fraction

    def __post_init__(self) -> None:
        if self.min_sets < 1 or not 0 < self.min_share <= 1:
            raise ValueError(
                "min_sets must be positive, and min_share above 0 and at most 1"
            )

    def is_met(
        self, shared: str, uses: str = "uses", other_uses: str = "other_uses"
    ) -> str:
        """Return the rule as a SQL predicate that uses only integer arithmetic."""
        numerator, denominator = self.min_share.as_integer_ratio()
        return f"""({shared} >= {self.min_sets}
                    AND {denominator} * {shared} >= {numerator} * ({uses} + {other_uses} - {shared}))"""


def item_occurrences(sets: DataFrame) -> DataFrame:
    """Explode a single array column into one row per distinct set and item.

    ``weight`` is how often the set occurs, ``uses`` is the number of sets containing the item, and
    ``company`` is a 128-bit fingerprint of those sets.
    """
    occurrences = stage_as_parquet(
        sets.toDF("items")
        .groupBy(F.sort_array("items").alias("items"))
        .agg(F.count("*").alias("weight"))
        .selectExpr("unhex(sha2(to_json(items), 256)) AS set_id", "weight", "items")
        .selectExpr("set_id", "weight", "explode(items) AS item")
    )
    fingerprint_sql = """struct(bit_xor(xxhash64(substring(set_id, 1, 16))) AS low,
                        bit_xor(xxhash64(substring(set_id, 17))) AS high) AS company"""
    aggregates = [F.sum("weight").alias("uses"), F.expr(fingerprint_sql)]
    return stage_as_parquet(
        with_group_aggregates(occurrences, ["item"], hash_salt("set_id"), *aggregates)
    )


def find_linked_groups(
    occurrences: DataFrame, rule: LinkRule, small_set_size: int = SMALL_SET_SIZE
) -> DataFrame:
    """Cluster ``item_occurrences``, mapping each ``node`` to ``root``, its group's minimum item.

    Root items have no row of their own.
    """
    frequent = occurrences.filter(F.col("uses") >= rule.min_sets)
    equivalent_items = stage_as_parquet(
        with_group_aggregates(
            frequent.select("item", "company").distinct(),
            ["company"],
            hash_salt("item"),
            F.min("item").alias("other"),
        )
        .filter("item <> other")
        .select("item", "other")
    )
    # Each set was a single input row, so it is safe to collect its items back into one.
    sets = stage_as_parquet(
        frequent.join(equivalent_items, "item", "left_anti")
        .groupBy("set_id", "weight")
        .agg(F.expr("sort_array(collect_list(struct(uses, item))) AS members"))
        .withColumn("set_size", F.size("members"))
        .filter("set_size > 1")
    )
    pairs = _count_small_set_pairs(
        sets.filter(F.col("set_size") <= small_set_size), rule
    )
    large_sets = sets.filter(F.col("set_size") > small_set_size)
    if large_sets.isEmpty():
        return connected_components(_filter_links(pairs, rule).union(equivalent_items))

    pairs = stage_as_parquet(pairs)
    members = stage_as_parquet(
        large_sets.selectExpr("set_id", "weight", "set_size", "inline(members)")
    )
    candidates = stage_as_parquet(_candidate_members(members, rule))
    initial_pairs = pairs.join(_pair_with_rarest_item(candidates), PAIR_COLUMNS, "full")
    groups = connected_components(
        _verified_links(initial_pairs, members, rule).union(equivalent_items)
    )
    blocks = _candidate_blocks(candidates, members, rule)
    remaining_pairs = _cross_group_pairs(blocks, groups, rule).join(
        pairs, PAIR_COLUMNS, "left"
    )
    return connected_components(
        _verified_links(remaining_pairs, members, rule).union(groups)
    )


def _filter_links(pair_counts: DataFrame, rule: LinkRule) -> DataFrame:
    return pair_counts.filter(rule.is_met("shared")).select("item", "other")


def _count_small_set_pairs(small_sets: DataFrame, rule: LinkRule) -> DataFrame:
    """Count co-occurrences of each member with the later, more frequent ones it could link to."""
    could_link = rule.is_met("member.uses", "member.uses", "later.uses")
    partners_sql = (
        f"filter(slice(members, position + 2, set_size), later -> {could_link})"
    )
    return (
        small_sets.selectExpr("*", "posexplode(members) AS (position, member)")
        .selectExpr(
            "weight", "member.*", f"inline({partners_sql}) AS (other_uses, other)"
        )
        .groupBy(*PAIR_COLUMNS)
        .agg(F.sum("weight").alias("shared"))
    )


def _verified_links(pairs: DataFrame, members: DataFrame, rule: LinkRule) -> DataFrame:
    """Return the pairs that satisfy the rule after adding their co-occurrences in large sets."""
    large_set_counts = prepare_for_skew_join(
        members.groupBy("item").agg(F.sum("weight").alias("large_uses"))
    )
    candidates = stage_as_parquet(
        pairs.join(large_set_counts, "item", "left")
        .join(large_set_counts.toDF("other", "other_large_uses"), "other", "left")
        .fillna({"shared": 0, "large_uses": 0, "other_large_uses": 0})
        .filter(rule.is_met("(shared + least(large_uses, other_large_uses))"))
    )
    cooccurrences = (
        candidates.filter("large_uses > 0 AND other_large_uses > 0")
        .join(members.select("item", "set_id", "weight"), "item")
        .join(
            members.selectExpr("item AS other", "set_id"),
            ["other", "set_id"],
            "left_semi",
        )
        .selectExpr(*PAIR_COLUMNS, "weight AS shared")
    )
    counts = candidates.select(*PAIR_COLUMNS, "shared").unionByName(cooccurrences)
    return _filter_links(
        counts.groupBy(*PAIR_COLUMNS).agg(F.sum("shared").alias("shared")), rule
    )


def _candidate_members(members: DataFrame, rule: LinkRule) -> DataFrame:
    """Prefix-filter large-set members to those that could be linked through large sets alone.

    Every set a pair shares is at least as large as the smallest one. An item's frequency in sets of
    that size or larger, its ``reach``, is therefore an upper bound on the pair's overlap.
    """
    largest_first = Window.partitionBy("item").orderBy(F.desc("set_size"))
    overlap_bounds = (
        members.groupBy("item", "set_size")
        .agg(F.sum("weight").alias("reach"))
        .withColumn("reach", F.sum("reach").over(largest_first))
    )
    return members.join(overlap_bounds, ["item", "set_size"]).filter(
        rule.is_met("reach", "uses", "reach")
    )


def _pair_with_rarest_item(candidates: DataFrame) -> DataFrame:
    rarest = F.expr("min(struct(uses, item)) AS rarest")
    return (
        with_group_aggregates(candidates, ["set_id"], hash_salt("item"), rarest)
        .filter("item <> rarest.item")
        .selectExpr("rarest.item", "rarest.uses", "item AS other", "uses AS other_uses")
        .distinct()
    )


def _candidate_blocks(
    candidates: DataFrame, members: DataFrame, rule: LinkRule
) -> DataFrame:
    """Assign the blocking keys (``venue``) that two items must share to become a candidate pair.

    A key identifies a pair of sets or a single set. A single-set key only yields a pair if either
    item has ``leads`` set for it. Pairs that also share a small set need no blocking key, as they
    are already counted and verified.
    """
    degrees = with_group_aggregates(
        members, ["item"], hash_salt("set_id"), F.expr("count(*) AS n")
    )
    low_degree_items = (
        degrees.filter(F.col("n") <= PAIRED_SETS)
        .groupBy("item")
        .agg(F.expr("collect_list(struct(set_size, set_id)) AS own_sets"))
    )
    later_sets_sql = (
        "filter(coalesce(own_sets, array()), own -> own > struct(set_size, set_id))"
    )
    blocking_keys_sql = f"""array_append(
        transform({later_sets_sql}, own -> struct(concat(set_id, own.set_id) AS venue, true AS leads)),
        struct(set_id AS venue, own_sets IS NULL OR weight >= {rule.min_sets} AS leads))"""
    return candidates.join(
        prepare_for_skew_join(low_degree_items), "item", "left"
    ).selectExpr("item", "uses", "reach", f"inline({blocking_keys_sql})")


def _cross_group_pairs(
    blocks: DataFrame, groups: DataFrame, rule: LinkRule
) -> DataFrame:
    """Return the candidate pairs that could merge two groups.

    At least one item of each pair is outside the largest group for its blocking key.
    """
    labeled = blocks.join(groups.toDF("item", "root"), "item", "left")
    labeled = stage_as_parquet(labeled.withColumn("root", F.coalesce("root", "item")))
    largest_groups = (
        labeled.groupBy("venue", "root")
        .count()
        .groupBy("venue")
        .agg(
            F.expr("max(struct(count, root)).root AS main"),
            F.sum("count").alias("present"),
        )
    )
    # Salt each blocking key to spread the items outside its largest group across many tasks.
    salt_sql = f"pmod(xxhash64(item), present DIV {ITEMS_PER_BLOCK} + 1) AS block"
    minority_items = labeled.join(largest_groups, "venue").filter("root <> main")
    minority_items = stage_as_parquet(minority_items.selectExpr("*", salt_sql))
    salted_keys = minority_items.selectExpr(
        "venue", "block", "leads AS for_leader"
    ).distinct()
    partners = labeled.join(salted_keys, "venue").filter("leads OR for_leader")
    partners = partners.withColumn("leads", F.col("for_leader"))
    endpoints_sql = "struct(a.uses, a.item), struct(b.uses, b.item)"
    return (
        minority_items.alias("a")
        .join(partners.alias("b").hint("merge"), ["venue", "block", "leads"])
        .filter("a.root <> b.root")
        .filter(rule.is_met("least(a.reach, b.reach)", "a.uses", "b.uses"))
        .selectExpr(
            f"least({endpoints_sql}) AS rarer", f"greatest({endpoints_sql}) AS commoner"
        )
        .selectExpr("rarer.*", "commoner.item AS other", "commoner.uses AS other_uses")
        .distinct()
    )

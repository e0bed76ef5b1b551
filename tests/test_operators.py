"""Test the skewed-group and graph operators against brute-force reference implementations."""

import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from viewledger.operators import cooccurrence
from viewledger.operators.chains import mark_reachable
from viewledger.operators.components import connected_components
from viewledger.operators.cooccurrence import (
    LinkRule,
    item_occurrences,
    find_linked_groups,
)
from viewledger.operators.groups import (
    hash_salt,
    sampled_range_bucket,
    cumulative_distribution,
    with_group_aggregates,
    with_running,
)

RULE = LinkRule(min_sets=2, min_share=Fraction(1, 5))
VALUES = st.integers(-3, 3) | st.integers(-(2**40), 2**40) | st.integers(65_534, 65_538)


def table(spark, columns: str, rows):
    return spark.createDataFrame(
        pa.table(dict(zip(columns.split(), map(list, zip(*rows)))))
    )


def reference_connected_components(edges) -> dict:
    """Map each node to the smallest node in its component, omitting nodes that map to themselves."""
    roots = {node: node for edge in edges for node in edge}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return {node: root for node, root in roots.items() if node != root}


def reference_links(sets, rule: LinkRule) -> set[tuple]:
    item_counts = Counter(item for items in sets for item in items)
    pair_counts = Counter(
        pair for items in sets for pair in combinations(sorted(items), 2)
    )
    return {
        (a, b)
        for (a, b), overlap in pair_counts.items()
        if overlap >= rule.min_sets
        and Fraction(overlap, item_counts[a] + item_counts[b] - overlap)
        >= rule.min_share
    }


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["g", "G", None]), VALUES), min_size=1, max_size=60
    )
)
def test_cumulative_distribution_matches_brute_force(spark, generated_rows):
    rows = [("g", 0), *generated_rows]
    expected = set()
    for group, value in rows:
        values = [v for g, v in rows if g == group]
        at_or_below = [v for v in values if v <= value]
        aggregates = (
            values.count(value),
            len(at_or_below),
            sum(at_or_below),
            len(values),
            sum(values),
        )
        expected.add((group, value, *aggregates))
    actual = collect_sorted_rows(
        cumulative_distribution(table(spark, "g v", rows), ["g"], "v")
    )
    assert len(actual) == len(expected) and set(actual) == expected


def test_keys_with_common_prefix_are_numbered_across_range_buckets(spark):
    keys = sorted(
        f"v{number:09d}" for number in random.Random(1).sample(range(10**6), 5000)
    )
    df = table(spark, "g key", [("hot", key) for key in reversed(keys)])
    bucket = sampled_range_bucket(df, "key")
    numbered_df = with_running(
        df, ["g"], ["key"], bucket, n=("sum", "1"), least=("min", "key")
    )
    expected = zip(keys, range(1, 5001), accumulate(keys, min))
    assert collect_sorted_rows(numbered_df, "key", "n", "least") == list(expected)
    assert max(Counter(collect_sorted_rows(df.select(bucket))).values()) < 250


def test_group_aggregates_join_to_each_row_exactly_once(spark):
    df = spark.range(9000).selectExpr("id", "IF(id % 3 = 0, -1, id DIV 3) AS g")
    result_df = with_group_aggregates(
        df, ["g"], hash_salt("id"), F.count("*").alias("size")
    )
    assert collect_sorted_rows(result_df, "id", "size") == [
        (n, 2 if n % 3 else 3000) for n in range(9000)
    ]


@pytest.mark.parametrize("max_links_in_row", [0, 12, 1000])
def test_both_reachability_strategies_match_sequential_traversal(
    spark, max_links_in_row
):
    rng = random.Random(2)
    chains = {"long": {str(n or ""): str(n + 1) for n in range(300)} | {"stray": "7"}}
    for i in range(60):
        tokens = [
            str(n or "") for n in range(rng.choice([0, 0, 0, 1]), rng.randrange(2, 20))
        ]
        chains[f"list {i}"] = {
            t: rng.choice([*tokens[1:], None, "lost"]) for t in tokens
        }
    links, expected = [], []
    for name, successors in chains.items():
        token, visited = "", set()
        while token in successors and token not in visited:
            visited.add(token)
            token = successors[token]
        links += [(name, token, next_token) for token, next_token in successors.items()]
        expected += [(name, token, token in visited) for token in successors]
    marked_df = mark_reachable(
        table(spark, "name token next_token", links), ["name"], max_links_in_row
    )
    assert collect_sorted_rows(marked_df, "name", "token", "is_reached") == sorted(
        expected
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    path = rng.sample(range(400), 400)
    edges = [
        *zip(path, path[1:]),
        *((1999, leaf) for leaf in range(1000, 1500)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(200)
    ] * 2
    roots = collect_sorted_rows(connected_components(table(spark, "a b", edges)))
    assert roots == sorted(reference_connected_components(edges).items())


@pytest.mark.parametrize(
    ("small_set_size", "rule"),
    [(1, RULE), (4, RULE), (99, RULE), (3, LinkRule(1, Fraction(1, 3)))],
)
def test_linked_groups_match_all_pairs_reference(
    spark, monkeypatch, small_set_size, rule
):
    monkeypatch.setattr(cooccurrence, "ITEMS_PER_BLOCK", 3)
    monkeypatch.setattr(cooccurrence, "PAIRED_SETS", 7)
    rng = random.Random(small_set_size)
    sets = [
        list(
            {
                f"t{start + rng.randrange(30)}"
                for _ in range(rng.choice([1, 2, 3, 5, 9]))
            }
        )
        for start in rng.choices(range(400), k=1000)
    ]
    sets += [*rng.sample(sets, 30), *[["twin 1", "twin 2", "twin 3", "t5"]] * 2]
    occurrences_df = item_occurrences(
        table(spark, "items", [(items,) for items in sets])
    )
    expected = reference_connected_components(reference_links(sets, rule))
    assert collect_sorted_rows(
        find_linked_groups(occurrences_df, rule, small_set_size)
    ) == sorted(expected.items())
    assert len(set(expected.values())) > 10


def test_large_sets_avoid_pairwise_expansion(spark):
    """Cover one unique set, two duplicates and three near-duplicates, each with 200 million pairs."""
    unique, duplicate, near_duplicate = (
        [f"{name} {n:05d}" for n in range(20_000)] for name in "abc"
    )
    sets = [
        unique,
        *map(list, zip(unique[::2], unique[1::2])),
        *([item] for item in unique[::2]),
    ]
    sets += [duplicate, duplicate]
    sets += [
        near_duplicate,
        near_duplicate[1:],
        near_duplicate[:-1],
        *([item] for item in near_duplicate),
    ]
    groups_df = find_linked_groups(
        item_occurrences(table(spark, "items", [(s,) for s in sets])), RULE
    )
    assert collect_sorted_rows(groups_df) == [
        *zip(unique[1::2], unique[::2]),
        *(
            (item, items[0])
            for items in (duplicate, near_duplicate)
            for item in items[1:]
        ),
    ]


@pytest.mark.parametrize("items", [2000, 4000])
def test_candidate_pair_count_stays_close_to_link_count_for_large_sets(
    spark, monkeypatch, items
):
    rng, candidate_counts = random.Random(items), []
    set_ids_by_item = {f"t{i}": set(rng.sample(range(40), 3)) for i in range(items)}
    sets = [
        ([item for item in set_ids_by_item if set_id in set_ids_by_item[item]],)
        for set_id in range(40)
    ]
    links = [
        (a, b)
        for a, b in combinations(set_ids_by_item, 2)
        if len(set_ids_by_item[a] & set_ids_by_item[b]) >= 2
    ]
    original_verify = cooccurrence._verified_links

    def count_and_verify(pairs_df, *args):
        candidate_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(cooccurrence, "_verified_links", count_and_verify)
    groups_df = find_linked_groups(item_occurrences(table(spark, "items", sets)), RULE)
    assert collect_sorted_rows(groups_df) == sorted(
        reference_connected_components(links).items()
    )
    assert sum(candidate_counts) <= len(links) + 3 * items

"""Traversal of linked lists of any length, such as the pages of a playlist."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.operators.groups import hash_salt, with_group_aggregates
from viewledger.runtime import checkpoint

# Lists with at most this many links are collected into a single row and traversed there.
MAX_IN_ROW_LINKS = 128


def mark_reachable(
    links: DataFrame,
    group_cols: Sequence[str],
    max_links_in_row: int = MAX_IN_ROW_LINKS,
) -> DataFrame:
    """Add is_reached: whether a link is reachable from its group's head (the empty ``token``).

    Each link has a ``token``, unique within its group, and a ``next_token`` that is null at a tail.
    Nearly all lists are short and take a single pass. Longer lists are never collected into one
    row, and take O(log n) passes.
    """
    links = checkpoint(links)
    is_short = F.col("count") <= max_links_in_row
    if links.groupBy(*group_cols).count().filter(~is_short).isEmpty():
        return _traverse_in_row(links, group_cols)
    with_counts = checkpoint(
        with_group_aggregates(
            links, group_cols, hash_salt("token"), F.count("*").alias("count")
        )
    )
    short_lists = _traverse_in_row(
        with_counts.filter(is_short).drop("count"), group_cols
    )
    return short_lists.unionByName(
        _traverse_by_pointer_jumping(
            with_counts.filter(~is_short).drop("count"), group_cols
        )
    )


def _traverse_in_row(links: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    fields = [name for name in links.columns if name not in group_cols]
    # One iteration per link is enough. At a tail or in a cycle, further iterations add no tokens.
    next_token_sql = "coalesce(try_element_at(next_of, element_at(path, -1)), '')"
    path_sql = f"aggregate(links, array(''), (path, step) -> array_union(path, array({next_token_sql})))"
    marked_sql = f"""transform(links, link -> struct(
                     {", ".join(f"link.{name} AS {name}" for name in fields)},
                     array_contains(path, link.token) AS is_reached))"""
    return (
        links.groupBy(*group_cols)
        .agg(F.collect_list(F.struct(*fields)).alias("links"))
        .selectExpr("*", "map_from_arrays(links.token, links.next_token) AS next_of")
        .selectExpr("*", f"{path_sql} AS path")
        .selectExpr(*group_cols, f"inline({marked_sql})")
    )


def _traverse_by_pointer_jumping(
    links: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Traverse by pointer jumping: each pass doubles the jump distance and the visited path."""
    link_key = [*group_cols, "token"]
    jumps = links.filter("next_token IS NOT NULL").select(*link_key, "next_token")
    reached = links.filter("token = ''").select(*link_key)
    while True:
        targets = jumps.join(reached, link_key, "left_semi").selectExpr(
            *group_cols, "next_token AS token"
        )
        newly_reached = checkpoint(
            targets.distinct().join(reached, link_key, "left_anti")
        )
        if newly_reached.isEmpty():
            reached_flags = reached.withColumn("is_reached", F.lit(True))
            return links.join(reached_flags, link_key, "left").fillna(
                {"is_reached": False}
            )
        reached = reached.unionByName(newly_reached)
        next_jumps = jumps.selectExpr(
            *group_cols, "token AS next_token", "next_token AS after_next"
        )
        jumps = checkpoint(
            jumps.join(next_jumps, [*group_cols, "next_token"]).selectExpr(
                *link_key, "after_next AS next_token"
            )
        )

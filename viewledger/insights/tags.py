"""Tag performance metrics and co-occurrence clustering for the latest snapshot."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.functions.tags import parse_tags
from viewledger.operators.cooccurrence import (
    LinkRule,
    item_occurrences,
    find_linked_groups,
)
from viewledger.operators.groups import hash_salt, with_group_aggregates
from viewledger.operators.snapshots import (
    resolve_snapshot_date,
    latest_snapshot,
    filter_by_date,
    deduplicate_video_days,
    video_days,
)

DEFAULT_COOCCURRENCE_RULE = LinkRule(min_sets=2, min_share=Fraction(1, 5))


def tag_performance(metadata: DataFrame, stats: DataFrame) -> DataFrame:
    """Return videos, views, likes and the top video per tag. A video counts fully for each tag."""
    latest_date = resolve_snapshot_date(metadata)
    return (
        video_days(
            filter_by_date(metadata, latest_date), filter_by_date(stats, latest_date)
        )
        .fillna({"view_count": 0, "like_count": 0})
        .select(
            "video_id", "view_count", "like_count", F.explode(parse_tags()).alias("tag")
        )
        .groupBy("tag")
        .agg(
            F.count("*").alias("videos"),
            F.sum("view_count").alias("total_views"),
            F.sum("like_count").alias("total_likes"),
            F.expr("sum(view_count) / count(*) AS avg_views"),
            F.expr(
                "min(struct(-view_count AS negated_views, video_id)).video_id AS top_video_id"
            ),
        )
    )


def tag_topics(
    metadata: DataFrame, rule: LinkRule = DEFAULT_COOCCURRENCE_RULE
) -> DataFrame:
    """Assign each tag a topic: its connected component, labelled with the component's minimum tag.

    By default, two tags are linked if they co-occur in at least two videos and have a Jaccard
    similarity of at least 1/5.
    """
    tag_lists = deduplicate_video_days(latest_snapshot(metadata), "tags").select(
        parse_tags()
    )
    occurrences = item_occurrences(tag_lists)
    components = find_linked_groups(occurrences, rule).toDF("tag", "root")
    tags = (
        occurrences.selectExpr("item AS tag", "uses AS videos")
        .distinct()
        .join(components, "tag", "left")
        .selectExpr("tag", "videos", "coalesce(root, tag) AS topic")
    )
    with_topic_size = with_group_aggregates(
        tags, ["topic"], hash_salt("tag"), F.count("*").alias("topic_size")
    )
    return with_topic_size.select("tag", "videos", "topic", "topic_size")

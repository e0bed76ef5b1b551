"""A Merkle manifest of a dataset, providing an inclusion and integrity proof for every row.

Each source has a tree over its rows, and a top-level tree (``crown``) combines the per-source roots
(subroots) into the dataset root. Only every ``stride``-th level is persisted; these levels are
called *tiers*. The nodes of a tier are grouped into aligned *subtrees*, each under one node of the
next tier. To generate proofs, a task collects a subtree, recomputes its internal nodes, emits the
sibling digests and discards the internal nodes.

Proofs are assembled top-down, so the part shared by all rows of a subtree is shuffled only once per
subtree. A row's full proof is materialized only in the task that consumes it.

All digests are lower-case hex SHA-256. A node is the digest of its children's concatenated digests.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.llm.documents import stored
from viewledger.llm.numbering import with_group_index
from viewledger.operators.groups import prepare_for_skew_join
from viewledger.runtime import new_scratch_path, scratch_scope

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_NODE_DDL = "tree string, index long, width long, digest string"
_EMPTY_PROOF = (
    "CAST(array() AS array<struct<before: array<string>, after: array<string>>>)"
)


@dataclass(frozen=True)
class MerkleManifest:
    """The Merkle tree levels persisted under ``path``, and their ``root`` digest.

    Leaves are sorted by ``doc_id`` within a source, and sources by their UTF-8 bytes. Nodes are
    hashed in chunks of ``arity``, including a final partial chunk, until one node remains.

    Nulls hash differently from any value, and texts are never truncated. A null source sorts first
    and a null ID last. Ties on ID are broken by digest, and each duplicate row gets its own leaf.
    An empty table has no root, so no row verifies against it. Only ``fields``, ``doc_id`` and
    ``source`` are read, so other columns cannot cause name collisions.
    """

    spark: SparkSession
    path: str
    root: str | None
    fields: Sequence[str]
    arity: int
    stride: int
    source_tiers: int
    crown_tiers: int

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        fields: Sequence[str] = FIELDS,
        arity: int = 16,
        stride: int = 2,
    ) -> MerkleManifest:
        """Write the leaves and every ``stride``-th level to a new directory or a scratch path."""
        if arity < 2 or stride < 1:
            raise ValueError("arity must be at least 2, and stride at least 1")
        spark = docs.sparkSession
        path = path or new_scratch_path(spark)
        leaves = docs.select(
            F.col("doc_id").cast("long"),
            F.expr("coalesce('+' || source, '') AS tree"),
            leaf_digest(fields).alias("digest"),
        )
        with scratch_scope(spark):
            leaves = with_group_index(
                leaves, "tree", [F.asc_nulls_last("doc_id"), "digest"]
            )
            source_trees = _MerkleForest.grow(leaves, f"{path}/sources", arity, stride)
            subroots = source_trees.roots().selectExpr(
                "tree AS source_tree", "'' AS tree", "digest"
            )
            subroots = with_group_index(subroots, "tree", ["source_tree"])
            top_tree = _MerkleForest.grow(subroots, f"{path}/crown", arity, stride)
        # Write the summary last so that a partially written manifest cannot be opened.
        top_tree.roots().agg(F.max("digest").alias("root")).withColumns(
            {
                "fields": F.lit(list(fields)),
                "arity": F.lit(arity),
                "stride": F.lit(stride),
                "source_tiers": F.lit(source_trees.tiers),
                "crown_tiers": F.lit(top_tree.tiers),
            }
        ).write.parquet(f"{path}/summary")
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> MerkleManifest:
        return cls(
            spark, path, **spark.read.parquet(f"{path}/summary").first().asDict()
        )

    def proofs(self) -> DataFrame:
        """Return ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof`` for every leaf.

        A proof has one step per level, from leaf to root, holding the sibling digests ``before``
        and ``after`` the node.
        """
        return self._proved(self._leaves()).select(
            "doc_id", "leaf", "subroot", "root", "proof"
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify rows, returning the ``proofs`` columns plus ``folded_root`` and ``verified``.

        Each row's root is recomputed using the proof of the first leaf with the same digest,
        falling back to the first leaf with the same ID. A row whose ID is not in the manifest has
        no proof and fails verification.
        """
        first_leaf = F.min(F.struct("tree", "index", "leaf"))
        by_digest = (
            self._leaves()
            .groupBy(F.col("leaf").alias("own"))
            .agg(first_leaf.alias("equal"))
        )
        by_id = (
            self._leaves()
            .groupBy(F.col("doc_id").alias("known"))
            .agg(first_leaf.alias("named"))
        )
        docs_with_leaf = (
            docs.select(
                F.col("doc_id").cast("long"), leaf_digest(self.fields).alias("own")
            )
            .join(prepare_for_skew_join(by_digest), "own", "left")
            .join(prepare_for_skew_join(by_id), F.expr("doc_id <=> known"), "left")
            .selectExpr("doc_id", "own", "coalesce(equal, named) AS place")
            .select("doc_id", "own", "place.*")
        )
        computed_root = folded_root(F.col("own"), F.col("proof")).alias("folded_root")
        return (
            self._proved(docs_with_leaf)
            .select("doc_id", "leaf", "subroot", "root", "proof", computed_root)
            .withColumn("verified", F.expr("coalesce(folded_root = root, false)"))
        )

    def _forest(self, name: str, tiers: int) -> _MerkleForest:
        return _MerkleForest(
            self.spark, f"{self.path}/{name}", self.arity, self.stride, tiers
        )

    def _leaves(self) -> DataFrame:
        leaves = self._forest("sources", self.source_tiers).nodes(0, "doc_id long")
        return leaves.selectExpr("doc_id", "tree", "index", "digest AS leaf")

    def _proved(self, leaves: DataFrame) -> DataFrame:
        top_tree = self._forest("crown", self.crown_tiers)
        subroots = top_tree.with_proofs(
            top_tree.nodes(0, "source_tree string"),
            top_tree.roots().selectExpr("tree", f"{_EMPTY_PROOF} AS proof"),
        ).selectExpr("source_tree AS tree", "digest AS subroot", "proof")
        leaf_proofs = self._forest("sources", self.source_tiers).with_proofs(
            leaves, subroots
        )
        return leaf_proofs.withColumn("root", F.lit(self.root).cast("string"))


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Hash a row, encoding each field as '<byte length>:<text>', or as '-' if it is null."""
    values = (F.col(name).cast("string") for name in fields)
    length_prefixed = (
        F.concat(F.octet_length(value), F.lit(":"), value) for value in values
    )
    return F.sha2(
        F.concat(*(F.coalesce(field, F.lit("-")) for field in length_prefixed)), 256
    )


def folded_root(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf digest and its proof, without reading the manifest."""
    return F.aggregate(
        proof, leaf, lambda node, step: _digest(step["before"], node, step["after"])
    )


def proof_digest(proof: Column) -> Column:
    """Hash all sibling digests in a proof, level by level and from left to right."""
    siblings = F.transform(
        proof, lambda step: F.concat_ws("", step["before"], step["after"])
    )
    return F.sha2(F.array_join(siblings, ""), 256)


def _digest(*digests: Column) -> Column:
    return F.sha2(F.concat_ws("", *digests), 256)


@dataclass(frozen=True)
class _MerkleForest:
    """Merkle trees persisted together, as their leaves plus ``tiers`` higher levels.

    ``width`` is a tree's node count at a given level. Once a tree is reduced to a single node, that
    node is propagated unchanged, so all roots end up in the last tier.
    """

    spark: SparkSession
    path: str
    arity: int
    stride: int
    tiers: int

    @classmethod
    def grow(
        cls, leaves: DataFrame, path: str, arity: int, stride: int
    ) -> _MerkleForest:
        max_width = (
            stored(leaves, f"{path}/level-0").agg(F.max("width")).first()[0] or 0
        )
        tiers = 1
        while arity ** (stride * tiers) < max_width:
            tiers += 1
        forest = cls(leaves.sparkSession, path, arity, stride, tiers)
        for tier in range(tiers):
            subtree_roots = forest._subtrees(tier).selectExpr(
                "tree", "index", "width", "nodes[0] AS digest"
            )
            stored(subtree_roots, forest._folder(tier + 1))
        return forest

    def nodes(self, tier: int, *extra_ddl: str) -> DataFrame:
        return self.spark.read.schema(", ".join([_NODE_DDL, *extra_ddl])).parquet(
            self._folder(tier)
        )

    def roots(self) -> DataFrame:
        return self.nodes(self.tiers)

    def with_proofs(self, df: DataFrame, roots: DataFrame, tier: int = 0) -> DataFrame:
        """Join each row, which references a node in ``tier``, to its tree's row in ``roots``.

        The proof steps from the node to its root are prepended to the ``proof`` from ``roots``.
        """
        if tier == self.tiers:
            return df.join(roots, "tree")
        subtrees = self._subtrees(tier).selectExpr(
            "tree", "index", f"levels AS levels_{tier}"
        )
        subtrees = self.with_proofs(subtrees, roots, tier + 1).withColumnRenamed(
            "index", "subtree"
        )
        steps = [
            self._siblings(f"levels_{tier}", height) for height in range(self.stride)
        ]
        return (
            df.withColumn("subtree", F.expr(f"index DIV {self.arity**self.stride}"))
            .join(subtrees, ["tree", "subtree"], "left")
            .withColumn("proof", F.concat(*steps, "proof"))
            .drop("subtree", f"levels_{tier}")
        )

    def _folder(self, tier: int) -> str:
        return f"{self.path}/level-{tier * self.stride}"

    def _subtrees(self, tier: int) -> DataFrame:
        """Return one row per subtree: its root node and its recomputed ``levels``, bottom-up.

        Levels at which the whole tree has only one node are omitted.
        """
        arity = self.arity
        subtrees = (
            self.nodes(tier)
            .groupBy(
                "tree", F.expr(f"index DIV {arity**self.stride}").alias("top"), "width"
            )
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(index, digest))).digest AS nodes"
                )
            )
            .selectExpr("tree", "top AS index", "width", "nodes", "array() AS levels")
        )
        parents = F.transform(
            F.sequence(F.lit(1), F.size("nodes"), F.lit(arity)),
            lambda start: _digest(F.slice("nodes", start, arity)),
        )
        for _ in range(self.stride):
            subtrees = subtrees.withColumns(
                {
                    "levels": F.expr(
                        "IF(width > 1, concat(levels, array(nodes)), levels)"
                    ),
                    "nodes": F.when(F.col("width") > 1, parents).otherwise(
                        F.col("nodes")
                    ),
                    "width": F.expr(f"(width + {arity - 1}) DIV {arity}"),
                }
            )
        return subtrees

    def _siblings(self, levels_col: str, height: int) -> Column:
        """Return a subtree's proof step at ``height`` as a one-element array, empty past the root."""
        arity = self.arity
        nodes = f"{levels_col}[{height}]"
        position = f"int(index % {arity**self.stride} DIV {arity**height})"
        before = f"slice({nodes}, {position} - {position} % {arity} + 1, {position} % {arity})"
        after = f"slice({nodes}, {position} + 2, {arity - 1} - {position} % {arity})"
        step = f"struct({before} AS before, {after} AS after)"
        return F.expr(f"IF(size({levels_col}) > {height}, array({step}), array())")

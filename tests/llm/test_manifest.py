"""Compare Merkle manifests with a pure-Python reference that builds the full trees."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    edge_case_rows,
    sample_rows,
    sorted_rows,
    with_conflicting_columns,
)
from viewledger.llm import queries
from viewledger.llm.manifest import FIELDS, MerkleManifest, folded_root, proof_digest

DDL = "doc_id long, source string, lang string, n_chars long, text string"


def digest(parts) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def reference_leaf_digest(row: tuple) -> str:
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)


def tree(nodes: list[str], arity: int) -> tuple[str, list[list[tuple]]]:
    """Return the Merkle root and each leaf's proof: its left and right siblings at every level."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + arity] for start in range(0, len(nodes), arity)
        ]
        for leaf_index, proof in enumerate(proofs):
            group_index, offset = divmod(leaf_index // leaves_per_node, arity)
            proof.append(
                (
                    sibling_groups[group_index][:offset],
                    sibling_groups[group_index][offset + 1 :],
                )
            )
        nodes, leaves_per_node = [
            digest(group) for group in sibling_groups
        ], leaves_per_node * arity
    return nodes[0], proofs


def reference_manifest(rows: list[tuple], arity: int = 16) -> list[tuple]:
    """Return (row, source subroot, root, inclusion proof) for each row."""

    def sort_key(row: tuple) -> tuple:
        return (
            row[1] is not None,
            (row[1] or "").encode(),
            row[0] is None,
            row[0],
            reference_leaf_digest(row),
        )

    rows_by_source = [
        list(source_rows)
        for _, source_rows in groupby(sorted(rows, key=sort_key), lambda row: row[1])
    ]
    source_trees = [
        tree([reference_leaf_digest(row) for row in source_rows], arity)
        for source_rows in rows_by_source
    ]
    root, subroot_proofs = tree([subroot for subroot, _ in source_trees], arity)
    return [
        (row, subroot, root, proof + subroot_proof)
        for source_rows, (subroot, proofs), subroot_proof in zip(
            rows_by_source, source_trees, subroot_proofs
        )
        for row, proof in zip(source_rows, proofs)
    ]


def assert_valid_proofs(manifest: MerkleManifest, rows: list[tuple]) -> None:
    proofs_df = manifest.proofs().withColumns(
        {
            "siblings": proof_digest(F.col("proof")),
            "folded": folded_root(F.col("leaf"), F.col("proof")),
        }
    )
    actual = (
        (*row[:4], [*map(tuple, row.proof)], *row[5:]) for row in proofs_df.collect()
    )
    assert sorted_rows(actual) == sorted_rows(
        (
            row[0],
            reference_leaf_digest(row),
            subroot,
            root,
            proof,
            reference_proof_digest(proof),
            root,
        )
        for row, subroot, root, proof in reference_manifest(rows, manifest.arity)
    )


def reference_proof_digest(proof: list[tuple]) -> str:
    return digest(node for left, right in proof for node in left + right)


def make_source_rows(*sizes: int) -> list[tuple]:
    sources = (f"source {n}" for n, size in enumerate(sizes) for _ in range(size))
    return [
        (n * 7919 % 10007, source, "en", n, f"text {n}")
        for n, source in enumerate(sources)
    ]


def test_document_proofs_match_reference_on_sample_corpus(spark, test_data):
    reference = reference_manifest(sample_rows(test_data, "documents", *FIELDS))
    assert sorted_rows(
        queries.document_proofs(spark, str(test_data / "sf0.01"))
    ) == sorted_rows(
        (
            row[0],
            reference_leaf_digest(row),
            subroot,
            root,
            reference_proof_digest(proof),
            root,
            True,
        )
        for row, subroot, root, proof in reference
    )


@pytest.mark.parametrize(
    ("arity", "stride", "sizes"),
    [
        (16, 2, (1, 2, 15, 16, 17, 255, 256, 257, *[1] * 9)),
        (3, 2, (*range(1, 12), 81, 82)),
        (2, 3, (8, 9, 1)),
        (4, 1, (17,)),
        (16, 2, (1,)),
    ],
)
def test_handles_full_partial_and_singleton_sibling_groups_at_any_stride(
    spark, arity, stride, sizes
):
    rows = make_source_rows(*sizes)
    manifest = MerkleManifest.build(
        spark.createDataFrame(rows, DDL), arity=arity, stride=stride
    )
    assert_valid_proofs(manifest, rows)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    # The last two sources would sort in the opposite order in UTF-16.
    sources = [None, "", "-", "é", "\uffff", "😀"]
    rows = [
        (doc_id, sources[(doc_id or 0) % 6], None, doc_id, text)
        for doc_id, text in edge_case_rows()
    ] + [(None,) * 5]
    docs_df = with_conflicting_columns(spark.createDataFrame(rows, DDL))
    docs_df = docs_df.withColumns(
        dict.fromkeys(["tree", "index", "leaf", "own", "proof"], F.lit(0))
    )
    manifest = MerkleManifest.build(docs_df, arity=2)
    assert_valid_proofs(manifest, rows)
    assert sorted_rows(manifest.verify(docs_df).select("verified")) == [(True,)] * len(
        rows
    )


def test_persisted_manifest_stores_strided_levels_and_detects_tampering(
    spark, tmp_path
):
    rows = make_source_rows(40, 3)
    path = tmp_path / "manifest"
    manifest = MerkleManifest.build(
        spark.createDataFrame(rows, DDL), str(path), arity=2, stride=3
    )
    assert {p.name for p in (path / "sources").iterdir()} == {
        "level-0",
        "level-3",
        "level-6",
    }

    # Deliberately null out a different field in each row to simulate tampering.
    tampered_rows = [(*rows[n][:n], None, *rows[n][n + 1 :]) for n in range(1, 5)]
    docs_df = spark.createDataFrame(
        [rows[0], rows[41], *tampered_rows, (-1, *rows[0][1:])], DDL
    )
    result_df = MerkleManifest.open(spark, str(path)).verify(docs_df)
    assert sorted_rows(
        result_df.select("doc_id", "leaf", "root", "verified")
    ) == sorted_rows(
        [
            (rows[n][0], reference_leaf_digest(rows[n]), manifest.root, n in (0, 41))
            for n in (*range(5), 41)
        ]
        + [(-1, None, manifest.root, False)]
    )


def test_empty_table_has_no_root(spark):
    docs_df = spark.createDataFrame(make_source_rows(1), DDL)
    manifest = MerkleManifest.build(docs_df.limit(0))
    assert manifest.root is None and manifest.proofs().count() == 0
    assert sorted_rows(manifest.verify(docs_df).select("verified")) == [(False,)]


def test_preserves_source_order_across_range_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = make_source_rows(300, 2) + make_source_rows(1) * 200
    assert_valid_proofs(MerkleManifest.build(spark.createDataFrame(rows, DDL)), rows)

"""Near-duplicate detection with one-permutation MinHash, LSH banding and star-shaped candidates.

A single hash assigns each shingle to a bin, and each bin keeps its minimum (Li et al. 2012). An
empty bin copies the value of the first non-empty bin in its own probe sequence (Shrivastava 2017,
"Optimal densification for fast and accurate minwise hashing"). Sets that match in every bin of a
band share a bucket.

Instead of being compared pairwise, bucket members are compared with the bucket's *hub*: the member
with the most collisions across all its buckets. These star edges are verified against the full
shingle sets, so a group of n near-duplicates is connected with about n comparisons.

A bucket that still contains several groups may hold an undetected match between members that are
dissimilar to its hub. Its members therefore go through an exact search: they are re-bucketed by
each of their rarest shingles (the positional prefix filter of Xiao et al. 2008), and more of them
become hubs in each pass, until no bucket contains two groups. These candidate edges are prefiltered
using *sketches*, which keep a few bits per bin. In each pass a group verifies only its top-ranked
edges; the rest are deferred to later passes, or dropped if their two groups have merged by then.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.llm.arrays import (
    GOLDEN_RATIO_64,
    TextBuffer,
    ngram_hashes,
    chunk_batches,
    mix64,
)
from viewledger.llm.documents import (
    DOC_KEY,
    DOC_KEY_DDL,
    MAX_DOC_ID,
    select_keyed_texts,
    doc_key_columns,
    pack_rows,
    stored,
    materialize_steps,
    unpack_rows,
)
from viewledger.operators.components import connected_components
from viewledger.operators.frames import union_by_name
from viewledger.operators.groups import top_n_per_group, prepare_for_skew_join

# Number of bucket hubs each set is compared with before falling back to the exact search.
INITIAL_HUBS = 3
# Exact search: the initial number of hubs per bucket, the initial number of edges verified per
# group, and the factor by which they grow between passes.
EXACT_HUBS = 32
EDGES_PER_PASS = 2
GROWTH_FACTOR = 4
# An edge is pruned if its sketch distance is more than SKETCH_DEVIATIONS standard deviations above
# that of a pair at the threshold. Small sets are exempt: their sketches are coarse, and a full
# comparison is just as cheap.
SKETCH_BITS = 4
SKETCH_DEVIATIONS = 5
SMALL_SET_SIZE = 64
# Approximate number of members per salt value when joining a bucket's members to its hubs.
MEMBERS_PER_SALT = 128
PROBE_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class MinHashDedup:
    """Matches documents whose word shingles have a Jaccard similarity of at least ``min_percent``.

    Text is split on whitespace, and ASCII letters are lowercased. A text shorter than one shingle
    is treated as a single shingle. With the defaults, a pair exactly at the threshold shares no
    bucket with probability about 2e-6, and is wrongly pruned by its sketches with probability below
    1e-4; more similar pairs are missed far less often. Every reported match is verified.

    Null texts and texts without words never match. Texts are never truncated. Every row gets a
    result, including duplicate IDs and rows, and null IDs sort last. Empty input produces an empty
    result. Other columns are ignored, regardless of their names.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 48
    bins_per_band: int = 5

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

        ``component_id`` is the smallest ID in the connected component; that document is kept.
        """
        return materialize_steps(self._labelled, docs).select(
            F.nullif("doc_id", F.lit(MAX_DOC_ID)).alias("doc_id"),
            F.col("size").alias("n_shingles"),
            F.nullif("component_id", F.lit(MAX_DOC_ID)).alias("component_id"),
            F.expr("doc_id = component_id AS kept"),
        )

    def remove(self, docs: DataFrame) -> DataFrame:
        """Keep the lowest-ID document of each group, deduplicating rows on ID and text."""
        representatives = materialize_steps(self._labelled, docs).filter(
            "doc_id = component_id"
        )
        packed = pack_rows(docs, **doc_key_columns()).withColumn(
            "tie", F.xxhash64(F.to_json("row"))
        )
        return unpack_rows(
            top_n_per_group(packed, DOC_KEY, ["tie"]).join(
                representatives, DOC_KEY, "semi"
            )
        )

    def shingle_sets(self, column: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text."""
        texts = TextBuffer.of(column, lower=True)
        words = texts.words()
        word_hashes = texts.hashes(words)
        ngrams = ngram_hashes(word_hashes, self.shingle_words)
        offsets = np.searchsorted(words.owner, np.arange(len(texts) + 1)).tolist()
        sets = []
        for start, end in zip(offsets, offsets[1:]):
            if end - start >= self.shingle_words:
                shingles = np.sort(ngrams[start : end - self.shingle_words + 1])
                sets.append(shingles[np.append(True, shingles[1:] != shingles[:-1])])
            else:
                sets.append(ngram_hashes(word_hashes[start:end], max(end - start, 1)))
        return sets

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one densified MinHash signature per set. Rows for empty sets are undefined."""
        num_bins = self.bands * self.bins_per_band
        sizes = np.array([len(hashes) for hashes in sets])
        shingles = np.concatenate(sets)
        cells = np.repeat(np.arange(len(sets)) * num_bins, sizes) + (
            shingles % num_bins
        ).astype(np.int64)
        min_hashes = np.full(len(sets) * num_bins, np.iinfo(np.uint64).max)
        np.minimum.at(min_hashes, cells, shingles)
        is_filled = np.bincount(cells, minlength=len(min_hashes)) > 0

        empty_cells = np.flatnonzero(~is_filled & np.repeat(sizes > 0, num_bins))
        attempt = 1
        while len(empty_cells):
            num_probes = max(min(attempt, PROBE_BATCH_SIZE // len(empty_cells)), 1)
            seeds = np.arange(num_bins)[:, None] + num_bins * np.arange(
                attempt, attempt + num_probes
            )
            bin_ids = empty_cells % num_bins
            probes = (mix64(seeds) % num_bins).astype(np.int64)[bin_ids] + (
                empty_cells - bin_ids
            )[:, None]
            source_cells = probes[
                np.arange(len(empty_cells)), is_filled[probes].argmax(axis=1)
            ]
            found = is_filled[source_cells]
            min_hashes[empty_cells[found]] = min_hashes[source_cells[found]]
            empty_cells = empty_cells[~found]
            attempt = attempt + num_probes
        return min_hashes.reshape(len(sets), num_bins)

    def sketches(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one bit-packed sketch per set: for every 64 bins, one long per sketch bit."""
        bins = mix64(self.signatures(sets))
        bins = np.pad(bins, [(0, 0), (0, -bins.shape[1] % 64)]).reshape(
            len(sets), -1, 1, 64
        )
        bits = bins >> np.arange(SKETCH_BITS, dtype=np.uint64)[:, None] & 1
        return np.packbits(bits.astype(np.bool_)).view(np.int64).reshape(len(sets), -1)

    def _sketch(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [
                hashes.values.to_numpy().view(np.uint64) for hashes in batch["shingles"]
            ]
            yield pa.record_batch(
                {"node": batch["node"], "sketch": list(self.sketches(sets))}
            )

    def _sign(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            sets = self.shingle_sets(batch["text"])
            band_hashes = ngram_hashes(
                self.signatures(sets).ravel(), self.bins_per_band
            )
            band_hashes = band_hashes[:: self.bins_per_band].reshape(
                len(sets), self.bands
            )
            buckets = (
                band_hashes + np.arange(self.bands, dtype=np.uint64) * GOLDEN_RATIO_64
            )
            yield (
                batch.select(DOC_KEY)
                .append_column(
                    "node", pa.array(map(_shingle_set_id, sets), pa.binary())
                )
                .append_column("size", pa.array(map(len, sets), pa.int64()))
                .append_column("buckets", pa.array(list(buckets.view(np.int64))))
            )

    def _full_sets(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            sets = self.shingle_sets(batch["text"])
            shingles = pa.array([hashes.view(np.int64) for hashes in sets])
            yield pa.record_batch(
                {
                    "node": [_shingle_set_id(hashes) for hashes in sets],
                    "shingles": shingles,
                }
            )

    def _labelled(self, docs: DataFrame) -> DataFrame:
        """Return each row's key, ``size`` and ``component_id``. Identical sets are searched once."""
        texts = select_keyed_texts(docs)
        schema = f"{DOC_KEY_DDL}, node binary, size long, buckets array<long>"
        hashed_docs = stored(texts.mapInArrow(self._sign, schema))
        members = (
            hashed_docs.filter("size > 0")
            .dropDuplicates(["node"])
            .select("node", "size", F.explode("buckets").alias("bucket"))
        )
        shared_buckets = members.groupBy("bucket").count().filter("count > 1")
        members = stored(
            members.join(prepare_for_skew_join(shared_buckets), "bucket").selectExpr(
                "bucket",
                "node",
                "size",
                "sum(count - 1) OVER (PARTITION BY node) AS company",
            )
        )
        candidate_keys = (
            hashed_docs.groupBy("node")
            .agg(F.min(F.struct(*DOC_KEY)).alias("sample"))
            .join(members.select("node").distinct(), "node", "semi")
        )
        candidate_texts = texts.join(
            candidate_keys.select("sample.*"), DOC_KEY, "semi"
        ).dropDuplicates(DOC_KEY)
        sets = stored(
            candidate_texts.mapInArrow(
                self._full_sets, "node binary, shingles array<long>"
            )
        )

        doc_groups = hashed_docs.select(*DOC_KEY, "size", F.col("node").alias("group"))
        for merges in self._merges(members, sets):
            doc_groups = _apply_group_merges(doc_groups, merges)
        doc_groups = stored(doc_groups)
        min_ids = doc_groups.groupBy("group").agg(F.min("doc_id").alias("first_id"))
        return doc_groups.join(prepare_for_skew_join(min_ids), "group").selectExpr(
            *DOC_KEY, "size", "IF(size > 0, first_id, doc_id) AS component_id"
        )

    def _merges(self, members: DataFrame, sets: DataFrame) -> Iterator[DataFrame]:
        """Yield each pass's mapping from merged group (``node``) to target group (``root``)."""
        merges = self._confirmed(stored(_star_edges(members)), sets)
        yield merges
        members = stored(
            _apply_group_merges(members.withColumn("group", F.col("node")), merges)
        )
        bucket_flags = members.groupBy("bucket").agg(
            F.expr("min(group) < max(group) AS is_mixed")
        )
        unresolved = members.join(
            prepare_for_skew_join(bucket_flags.filter("is_mixed")), "bucket"
        )
        unresolved_sets = stored(
            unresolved.select("node", "size", "group").distinct().join(sets, "node")
        )
        yield from self._exact_merges(unresolved_sets)

    def _exact_merges(self, unresolved_sets: DataFrame) -> Iterator[DataFrame]:
        sets = unresolved_sets.select("node", "shingles")
        members = self._under_rare_shingles(unresolved_sets)
        sketches = stored(
            sets.mapInArrow(self._sketch, "node binary, sketch array<long>")
        )
        num_hubs = EXACT_HUBS
        edge_limit = EDGES_PER_PASS
        pending = []
        while not (members := _mark_hubs(members, num_hubs)).isEmpty():
            edges = self._plausible(stored(_cross_group_edges(members)), sketches)
            merges, pending = self._try_edges([edges, *pending], sets, edge_limit)
            yield merges
            members = _apply_group_merges(members.filter("NOT is_hub"), merges)
            num_hubs = num_hubs * GROWTH_FACTOR
        while pending:
            merges, pending = self._try_edges(
                pending, sets, edge_limit := edge_limit * GROWTH_FACTOR
            )
            yield merges

    def _try_edges(
        self, candidates: list[DataFrame], sets: DataFrame, edge_limit: int
    ) -> tuple[DataFrame, list[DataFrame]]:
        """Verify about ``edge_limit`` edges per set, returning the merges and the pending edges."""
        edges = stored(union_by_name(candidates).distinct())
        if edges.count() <= edge_limit * sets.count():
            return self._confirmed(edges, sets), []
        top_edges = stored(_top_candidate_edges(edges, edge_limit))
        merges = self._confirmed(top_edges, sets)
        pending = _apply_group_merges(
            edges.join(top_edges, ["node", "hub"], "anti"), merges
        )
        return merges, [
            _apply_group_merges(pending, merges, "hub_group").filter(
                "group <> hub_group"
            )
        ]

    def _plausible(self, edges: DataFrame, sketches: DataFrame) -> DataFrame:
        """Prefilter edges by sketch distance, adding ``differ``, the number of mismatched bins."""
        num_bins = self.bands * self.bins_per_band
        p_mismatch = (1 - self.min_percent / 100) * (1 - 0.5**SKETCH_BITS)
        max_distance = num_bins * p_mismatch + SKETCH_DEVIATIONS * math.sqrt(
            num_bins * p_mismatch * (1 - p_mismatch)
        )
        mismatch_masks = (
            " | ".join(
                f"sketch[{i}] ^ theirs[{i}]" for i in range(start, start + SKETCH_BITS)
            )
            for start in range(0, math.ceil(num_bins / 64) * SKETCH_BITS, SKETCH_BITS)
        )
        return (
            _join_hub_values(edges, sketches)
            .withColumn(
                "differ",
                F.expr(" + ".join(f"bit_count({mask})" for mask in mismatch_masks)),
            )
            .filter(f"differ <= {max_distance} OR size <= {SMALL_SET_SIZE}")
            .select("node", "group", "hub", "hub_group", "differ")
        )

    def _confirmed(self, edges: DataFrame, sets: DataFrame) -> DataFrame:
        """Return the group merges from edges whose exact Jaccard similarity meets the threshold."""
        is_similar = f"""{100 + self.min_percent}L * size(array_intersect(shingles, theirs))
                      >= {self.min_percent}L * (size(shingles) + size(theirs))"""
        matches = (
            _join_hub_values(edges, sets)
            .filter(is_similar)
            .select("group", "hub_group")
        )
        return connected_components(matches.distinct())

    def _under_rare_shingles(self, sets: DataFrame) -> DataFrame:
        """Bucket each set by its prefix: every shingle that could be the rarest shared in a match.

        Only shingles that also occur in another group count. The fewer of them remain from a given
        position on, the smaller the other set must be to meet the threshold: ``partner_limit`` is
        its maximum size. This prunes the many documents that collided only on a common passage.
        """
        sets = sets.selectExpr("node", "size", "group", "explode(shingles) AS bucket")
        is_common = "min(xxhash64(group)) < max(xxhash64(group)) AS is_common"
        shingle_stats = sets.groupBy("bucket").agg(
            F.count("*").alias("holders"), F.expr(is_common)
        )
        percent = self.min_percent
        return (
            sets.join(
                prepare_for_skew_join(shingle_stats.filter("is_common")), "bucket"
            )
            .groupBy("node", "size", "group")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(holders, bucket))).bucket AS rarest"
                )
            )
            .selectExpr(
                "*",
                "size(rarest) AS common",
                f"({percent} * size + 99) DIV 100 AS needed",
            )
            .selectExpr(
                "*", "posexplode(slice(rarest, 1, greatest(common - needed + 1, 0)))"
            )
            .selectExpr(
                "col AS bucket",
                "node",
                "size",
                "group",
                f"(common - pos) * {100 + percent}L DIV {percent} - size AS partner_limit",
            )
        )


def _shingle_set_id(shingles: np.ndarray) -> bytes:
    """Return a set's ID: a 128-bit digest prefixed with its size, so smaller sets sort first."""
    return (
        len(shingles).to_bytes(4) + hashlib.blake2b(shingles, digest_size=16).digest()
    )


def _apply_group_merges(
    df: DataFrame, merges: DataFrame, group_col: str = "group"
) -> DataFrame:
    joined = df.join(merges.toDF(group_col, "root"), group_col, "left")
    return joined.withColumn(group_col, F.coalesce("root", group_col)).drop("root")


def _join_hub_values(edges: DataFrame, values: DataFrame) -> DataFrame:
    """Join each edge to its node's value and, as ``theirs``, its hub's value.

    The join is salted to avoid hot keys: each hub's value is replicated across a number of salts
    (``lanes``) proportional to its edge count.
    """
    salt_counts = edges.groupBy("hub").agg(
        F.expr(f"count(*) DIV {MEMBERS_PER_SALT} + 1 AS lanes")
    )
    hubs = salt_counts.join(values.toDF("hub", "theirs"), "hub")
    hubs = hubs.selectExpr("hub", "theirs", "explode(sequence(0, lanes - 1)) AS lane")
    salted = edges.join(prepare_for_skew_join(salt_counts), "hub").selectExpr(
        "*", "pmod(hash(node), lanes) AS lane"
    )
    return salted.join(values, "node").join(hubs, ["hub", "lane"])


def _top_candidate_edges(edges: DataFrame, edge_limit: int) -> DataFrame:
    """Return each group's ``edge_limit`` incident edges with the smallest sketch distance."""
    endpoints = edges.withColumn("end", F.explode(F.array("group", "hub_group")))
    top_edges = top_n_per_group(
        endpoints, ["end"], ["differ", "node", "hub"], edge_limit
    )
    return top_edges.select(*edges.columns).distinct()


def _star_edges(members: DataFrame) -> DataFrame:
    """Return edges from each set to the hubs of its buckets that have the most collisions."""
    hubs = members.groupBy("bucket").agg(
        F.expr("min(struct(-company AS rank, node)) AS hub")
    )
    return (
        members.join(prepare_for_skew_join(hubs), "bucket")
        .filter("hub.node <> node")
        .groupBy("node")
        .agg(
            F.expr(
                f"slice(sort_array(collect_set(hub)), 1, {INITIAL_HUBS}).node AS hubs"
            )
        )
        .selectExpr("node", "explode(hubs) AS hub")
        .selectExpr("*", "node AS group", "hub AS hub_group")
    )


def _mark_hubs(members: DataFrame, num_hubs: int) -> DataFrame:
    """Return members of multi-group buckets, flagging about ``num_hubs`` per bucket as ``is_hub``.

    Every cross-group pair has an endpoint outside the bucket's largest group, so hubs are chosen
    only from the other groups.
    """
    members = stored(members.select("bucket", "node", "size", "group", "partner_limit"))
    min_sizes = members.groupBy("bucket").agg(F.min("size").alias("least_size"))
    members = members.join(prepare_for_skew_join(min_sizes), "bucket").filter(
        "least_size <= partner_limit"
    )
    members = stored(members.drop("least_size"))
    mixed_buckets = (
        members.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(
            F.expr("max(struct(count, group)).group AS largest"),
            F.expr("sum(count) - max(count) AS outsiders"),
            F.expr(f"sum(count) DIV {MEMBERS_PER_SALT} + 1 AS lanes"),
        )
        .filter("outsiders > 0")
    )
    is_hub = F.expr(
        f"group <> largest AND pmod(xxhash64(node), outsiders DIV {num_hubs} + 1) = 0"
    )
    return stored(
        members.join(prepare_for_skew_join(mixed_buckets), "bucket").withColumn(
            "is_hub", is_hub
        )
    )


def _cross_group_edges(members: DataFrame) -> DataFrame:
    """Return edges from hubs to members of other groups whose set sizes allow a match."""
    hubs = members.filter("is_hub").selectExpr(
        "bucket",
        "explode(sequence(0, lanes - 1)) AS lane",
        "node AS hub",
        "group AS hub_group",
        "size AS hub_size",
        "partner_limit AS hub_limit",
    )
    return (
        members.withColumn("lane", F.expr("pmod(hash(node), lanes)"))
        .join(hubs, ["bucket", "lane"])
        .filter("group <> hub_group AND (NOT is_hub OR hub < node)")
        .filter("size <= hub_limit AND hub_size <= partner_limit")
        .select("node", "size", "group", "hub", "hub_group")
        .distinct()
    )

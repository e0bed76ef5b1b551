"""Predefined corpus queries, each applying one operator to a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.llm.chat_format import ChatTemplate
from viewledger.llm.chat_layouts import LayoutRegistry
from viewledger.llm.curriculum import Curriculum, assign_schedules_round_robin
from viewledger.llm.decontamination import Decontamination
from viewledger.llm.documents import word_count
from viewledger.llm.host_quality import QualityRules
from viewledger.llm.licenses import LicenseScanner
from viewledger.llm.main_text import BlockLabeller
from viewledger.llm.manifest import MerkleManifest, proof_digest
from viewledger.llm.minhash import MinHashDedup
from viewledger.llm.search import SearchIndex
from viewledger.llm.suffix_array import SuffixArrayDedup
from viewledger.llm.suffix_tree import SubstringDedup
from viewledger.llm.token_counts import TokenCounter
from viewledger.llm.toxicity import ToxicityModel

# Schedules with mean weights 1, 2 and 3. The first ramps down as the last ramps up.
SCHEDULES = ((1.5, 1.0, 0.5), (2.0, 2.0, 2.0), (2.5, 3.0, 3.5))
TOXICITY_THRESHOLD = 0.3
TOKENIZER = "word_bpe_49k.json"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def round_trip_conversations(records: DataFrame) -> DataFrame:
    """Format conversations, parse them back and return their digests.

    ``records`` must have ``conv_id``, ``position`` and a JSON ``record`` column.
    """
    template = ChatTemplate()
    return template.audit(template.format(LayoutRegistry().canonical_turns(records)))


def with_proof_digests(verified: DataFrame) -> DataFrame:
    """Replace the ``proof`` column of manifest verification results with its SHA-256 digest."""
    digested = verified.withColumn("proof", proof_digest(F.col("proof")))
    return digested.withColumnRenamed("proof", "proof_sha256")


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each conversation's turns and training text, parsed back from its formatted text."""
    record = F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"}).alias(
        "record"
    )
    turns = read_corpus_table(spark, data_dir, "conversations")
    return round_trip_conversations(
        turns.select("conv_id", F.col("turn").alias("position"), record)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words a curriculum samples per document, ordered by first position."""
    docs = read_corpus_table(spark, data_dir).select(
        "doc_id", "source", word_count().alias("size")
    )
    plan = Curriculum().plan(docs, assign_schedules_round_robin(docs, SCHEDULES))
    first_position = F.get("positions", 0).alias("first_position")
    result = plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", first_position
    )
    return result.orderBy(F.asc_nulls_last("first_position"), "doc_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter decision, using ``source`` as the host."""
    return QualityRules().judge(
        read_corpus_table(spark, data_dir), host=F.col("source")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training."""
    held_out = F.expr("crc32(string(doc_id)) % 4 = 2")
    docs = read_corpus_table(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    scored = ToxicityModel.fit(docs, labels.filter(~held_out)).score(docs)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses mentioned in each document."""
    licenses = LicenseScanner().scan(read_corpus_table(spark, data_dir))
    return licenses.withColumns(
        {name: F.array_join(name, ",") for name in ("base_labels", "labels")}
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = BlockLabeller.fit(pages).extract(pages)
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination statistics and a digest of the matched items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    overlap = Decontamination().find(read_corpus_table(spark, data_dir), benchmark)
    return overlap.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
        "longest_match",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing all 200-byte substrings that occur more than once."""
    deduped = SuffixArrayDedup().find(read_corpus_table(spark, data_dir))
    return deduped.selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed, 0L, (bytes, span) -> bytes + span.end - span.start) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(coalesce(kept, X''), 256) AS kept_sha256",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is retained."""
    return MinHashDedup().groups(read_corpus_table(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing 13-word passages seen in an earlier document."""
    deduped = SubstringDedup().find(read_corpus_table(spark, data_dir))
    normalized_text = F.regexp_replace(
        F.coalesce("kept", F.lit("")), r"\s{2,}|[\x09-\x0D]", " "
    )
    digest = F.sha2(F.trim(normalized_text), 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_words", "n_removed", digest)


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a Merkle manifest and verify each document's leaf and inclusion proof against its root."""
    docs = read_corpus_table(spark, data_dir)
    return with_proof_digests(MerkleManifest.build(docs).verify(docs))


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-scoring documents for each benchmark item."""
    index = SearchIndex.build(read_corpus_table(spark, data_dir))
    return index.search(read_corpus_table(spark, data_dir, "benchmark"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 2048-token context."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return TokenCounter(TOKENIZER).count(docs).drop("text")

"""Build a training dataset from raw documents: filter, deduplicate, decontaminate and mix.

Each stage consumes the full output of the previous one, and all but the last preserve the input
columns. The first stage drops null, empty and very short texts and the second drops duplicate rows,
but every stage also handles such input on its own, as documented by its operator. Empty input
produces empty output.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.llm.curriculum import Curriculum, assign_schedules_round_robin
from viewledger.llm.decontamination import Decontamination
from viewledger.llm.documents import stored, materialize_steps, word_count
from viewledger.llm.host_quality import QualityRules
from viewledger.llm.minhash import MinHashDedup
from viewledger.llm.queries import SCHEDULES, read_corpus_table
from viewledger.llm.suffix_array import SuffixArrayDedup
from viewledger.runtime import session_builder


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, and entire sources where most documents fail."""
    return QualityRules().remove(docs, host=F.col("source"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return MinHashDedup().remove(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the remaining duplicated 200-byte substrings and drop documents left empty."""
    return SuffixArrayDedup().remove(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap and remove long matches from the rest."""
    return Decontamination().remove(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled occurrence of a document, in training order.

    The ``size``, ``epoch`` and ``position`` columns overwrite input columns with the same names.
    """
    sized_docs = docs.withColumn("size", word_count())
    return Curriculum().mix(sized_docs, assign_schedules_round_robin(docs, SCHEDULES))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeats),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing to Parquet between stages."""
    *initial_filters, last_filter, mix_stage = (stage for _, stage in STAGES)

    def apply_filters(docs: DataFrame) -> DataFrame:
        for stage in initial_filters:
            docs = stored(stage(spark, docs, sf_dir))
        return last_filter(spark, docs, sf_dir)

    return mix_stage(
        spark,
        materialize_steps(apply_filters, read_corpus_table(spark, sf_dir)),
        sf_dir,
    )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output_dir", help="a new folder; its files are in training order by name"
    )
    args = parser.parse_args()
    spark = session_builder("corpus-pipeline").getOrCreate()
    run(spark, args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()

"""Rule-based quality filtering at the document and host level.

Document rules catch obviously low-quality pages but miss the rest of a spam site, so failures are
also aggregated per host. A raw failure rate could reject a host for a single bad page, so each rate
is shrunk towards a beta prior fitted across all hosts by the method of moments.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.llm.documents import (
    DOC_KEY,
    MAX_DOC_ID,
    WORD_PATTERN,
    doc_key_columns,
    let,
    pack_rows,
    stored,
    text_or_empty,
    unpack_rows,
)
from viewledger.operators.groups import hash_salt

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_NGRAM_SIZE = 5
# Minimum and maximum prior strength, as a pseudo-count of documents.
PRIOR_STRENGTHS = (2.0, 1000.0)


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, without a leading ``www.`` or ``m.``."""
    return F.regexp_replace(
        F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^(www|m)\.", ""
    )


@dataclass(frozen=True)
class QualityRules:
    """Filter that keeps documents which pass every rule and whose host is not rejected.

    The base rules fail a text with too few words, or with too many words inside repeated 5-grams.
    Two additional rules fail a text with too many symbols per word or too many duplicate lines. A
    host is rejected if its shrunk failure rate, minus ``doubt`` standard deviations, exceeds both
    ``max_host_failure_rate`` and the mean failure rate across hosts.

    Null or empty texts have no words and therefore fail. A null host is never rejected. Texts are
    never truncated. Every row is counted and gets a result, including rows with null or duplicate
    ids and duplicate rows. Empty input produces empty output. Other columns are ignored, regardless
    of their names.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbol_percent: int = 30
    max_repeated_line_percent: int = 50
    max_host_failure_rate: float = 0.5
    doubt: float = 2.0

    def judge(self, docs: DataFrame, host: Column) -> DataFrame:
        """Return each row's ``doc_id``, metrics, failed rules, host rates and ``kept`` flag."""
        results_df = self._verdicts(docs, host).drop("variant")
        return results_df.withColumn("doc_id", F.nullif("doc_id", F.lit(MAX_DOC_ID)))

    def remove(self, docs: DataFrame, host: Column) -> DataFrame:
        """Drop documents that fail a rule or belong to a rejected host."""
        keys = [*DOC_KEY, "origin"]
        # Wrap the host in an array to make the join null-safe.
        results_df = self._verdicts(docs, host).withColumn("origin", F.array("host"))
        packed_df = pack_rows(docs, **doc_key_columns(), origin=F.array(host))
        return unpack_rows(
            packed_df.join(results_df.filter("NOT kept").select(*keys), keys, "anti")
        )

    def _verdicts(self, docs: DataFrame, host: Column) -> DataFrame:
        df = pack_rows(docs, **doc_key_columns(), host=host, text=text_or_empty()).drop(
            "row"
        )
        rules = {
            "too_short": f"n_words < {self.min_words}",
            "repetitive": f"100 * n_repeat_words > {self.max_repeat_percent} * n_words",
            "symbols": f"100 * n_symbols > {self.max_symbol_percent} * n_words",
            "repeated_lines": f"100 * n_dup_lines > {self.max_repeated_line_percent} * n_lines",
        }
        failed_rules = (
            F.when(F.expr(condition), name) for name, condition in rules.items()
        )
        metrics_df = stored(_compute_text_metrics(df)).withColumns(
            {
                "base_failed": F.expr(f"{rules['too_short']} OR {rules['repetitive']}"),
                "failed_rules": F.concat_ws(",", *failed_rules),
                "lane": hash_salt(", ".join(DOC_KEY)),
            }
        )
        # Salted join: replicate each host's row per salt (``lane``) to spread large hosts over tasks.
        hosts_df = self._hosts(metrics_df).withColumn("lane", F.explode("lane"))
        is_kept = F.expr("failed_rules = '' AND host_rejected IS NOT TRUE AS kept")
        return metrics_df.join(hosts_df, ["host", "lane"], "left").select(
            *metrics_df.drop("host", "failed_rules", "lane").columns,
            is_kept,
            "failed_rules",
            *hosts_df.drop("lane").columns,
        )

    def _hosts(self, metrics_df: DataFrame) -> DataFrame:
        hosts_df = stored(
            metrics_df.filter("host IS NOT NULL")
            .groupBy("host")
            .agg(
                F.count("*").alias("host_docs"),
                F.expr("avg(int(failed_rules <> '')) AS host_rate"),
                F.collect_set("lane").alias("lane"),
            )
        )
        prior = _beta_prior(hosts_df)
        effective_n = F.col("host_docs") + prior["strength"]
        rate = (
            F.expr("host_docs * host_rate") + prior["strength"] * prior["mean"]
        ) / effective_n
        lower_bound = rate - self.doubt * F.sqrt(
            F.abs(rate * (1 - rate)) / (effective_n + 1)
        )
        cutoff = F.greatest(F.lit(self.max_host_failure_rate), prior["mean"])
        return hosts_df.withColumns(
            {"host_shrunk_rate": rate, "host_rejected": lower_bound > cutoff}
        )


def _beta_prior(hosts_df: DataFrame) -> Column:
    """Estimate the prior's ``mean`` and ``strength`` from the overdispersion of the host rates."""
    mean = F.avg("host_rate")
    sampling_var = F.avg(1 / F.col("host_docs"))
    observed_var = F.try_divide(F.var_samp("host_rate"), mean * (1 - mean))
    correlation = F.try_divide(observed_var - sampling_var, 1 - sampling_var)
    max_corr, min_corr = (F.lit(1 / (strength + 1)) for strength in PRIOR_STRENGTHS)
    strength = 1 / F.least(F.greatest(correlation, min_corr), max_corr) - 1
    return hosts_df.agg(
        F.struct(mean.alias("mean"), strength.alias("strength"))
    ).scalar()


def _compute_text_metrics(df: DataFrame) -> DataFrame:
    """Replace the ``text`` column with its quality metrics."""
    tokenized_df = df.withColumns(
        {
            "words": F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0),
            "lines": F.filter(
                F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
        "n_lines": F.size("lines"),
    }
    metric_cols = (value.cast("long").alias(name) for name, value in metrics.items())
    return tokenized_df.select(*df.drop("text").columns, *metric_cols)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text.

    A hash check rules out most texts. For the rest, the n-grams are sorted to find duplicates.
    """
    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_NGRAM_SIZE)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_NGRAM_SIZE)]

    def find_repeats(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            before, after = (
                F.get(sorted_ngrams, index + offset)["gram"] for offset in (-1, 1)
            )
            return (entry["gram"] == before) | (entry["gram"] == after)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered(positions: Column) -> Column:
        size = F.lit(REPEAT_NGRAM_SIZE)
        counts = F.transform(
            positions, lambda pos, i: F.least(pos - F.get(positions, i - 1), size)
        )
        return F.aggregate(counts, F.lit(0), lambda acc, x: acc + x)

    def to_entry(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("gram"), start.alias("start")
        )

    hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
    return (
        F.when(F.size(words) <= REPEAT_NGRAM_SIZE, 0)
        .when(F.size(F.array_distinct(hashes)) > F.size(words) - REPEAT_NGRAM_SIZE, 0)
        .otherwise(
            let(
                let(F.sort_array(F.transform(starts, to_entry)), find_repeats),
                count_covered,
            )
        )
    )

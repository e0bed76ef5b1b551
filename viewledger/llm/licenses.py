"""Detect license notices using a positional inverted index of each template's rarest words.

Template words are weighted by their inverse document frequency (IDF) in the corpus, and each
template is indexed by its rarest words. Document terms are looked up in this index. Each posting
implies a start position for the template in the document; postings that agree on it, within a few
words, form one candidate match, scored by their share of the template's weight. A candidate is
accepted only if all of the template's key phrases also appear verbatim at the expected positions.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.llm.documents import stored, text_or_empty
from viewledger.llm.license_templates import BASE_PHRASES, TEMPLATES, Template

ALPHANUMERIC_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Posting(NamedTuple):
    """Index entry for a weighted rare word or key phrase. ``keys`` is the key phrase count."""

    term: str
    template: int
    label: str
    keys: int
    offset: int
    weight: float = 0.0
    is_key: bool = False


@dataclass(frozen=True)
class LicenseScanner:
    """Labels documents by the license notices they contain, ignoring ASCII case and punctuation.

    Each template is indexed by its ``rare_words`` rarest words, and a match needs at least
    ``min_score`` of their total weight. Each term may be up to ``slack`` words from its expected
    position, which tolerates inserted and deleted words.

    Null or empty texts have no words, no labels and a score of 0. Texts are never truncated. Every
    row gets a result, including rows with null or duplicate ids and duplicate rows. IDF ties are
    broken by word order in the template. Empty input produces empty output. Other columns are
    ignored, regardless of their names.
    """

    templates: tuple[Template, ...] = TEMPLATES
    base_phrases: tuple[tuple[str, str], ...] = BASE_PHRASES
    rare_words: int = 4
    min_score: float = 0.45
    slack: int = 2

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_words``, base phrase statistics, labels and score.

        ``n_base`` counts base phrase occurrences; ``first_word`` and ``last_word`` are the word
        offsets of the first and last one. ``labels`` is the union of ``base_labels`` and the labels
        of matched templates. ``score`` is the highest match score.
        """
        lowercased = F.translate(text_or_empty(), ascii_uppercase, ascii_lowercase)
        words = F.regexp_extract_all(lowercased, F.lit(ALPHANUMERIC_WORD), 0).alias(
            "words"
        )
        tokens_df = docs.select("doc_id", words)
        postings = self.postings(self._rarities(tokens_df))
        base_terms = {
            " ".join(_tokenize(phrase)): label for phrase, label in self.base_phrases
        }
        hits_df = stored(
            tokens_df.select(
                F.monotonically_increasing_id().alias("file"),
                "doc_id",
                F.size("words").cast("long").alias("n_words"),
                _find_term_positions(
                    F.col("words"), {*base_terms, *(p.term for p in postings)}
                ).alias("places"),
            )
        )
        base_hits = F.filter("places", lambda hit: hit["term"].isin(*base_terms))
        label_map = F.map_from_arrays(
            F.lit(list(base_terms)), F.lit(list(base_terms.values()))
        )
        base_labels = F.array_distinct(
            F.transform(base_hits["term"], lambda term: label_map[term])
        )
        matched_labels = F.coalesce("matched", F.array())
        return hits_df.join(self._matches(hits_df, postings), "file", "left").select(
            "doc_id",
            "n_words",
            F.size(base_hits).cast("long").alias("n_base"),
            F.array_min(base_hits["at"]).cast("long").alias("first_word"),
            F.array_max(base_hits["at"]).cast("long").alias("last_word"),
            F.sort_array(base_labels).alias("base_labels"),
            F.sort_array(F.array_union(base_labels, matched_labels)).alias("labels"),
            F.coalesce("score", F.lit(0.0)).alias("score"),
        )

    def postings(self, idf: dict[str, float]) -> list[Posting]:
        """Build the inverted index, given the IDF of every template word."""
        postings = []
        for template_id, (label, text, key_phrases) in enumerate(self.templates):
            make_posting = partial(
                Posting, template=template_id, label=label, keys=len(key_phrases)
            )
            words = _tokenize(text)
            rarest = sorted(enumerate(words), key=lambda w: -idf[w[1]])[
                : self.rare_words
            ]
            total_idf = sum(idf[word] for _, word in rarest)
            for offset, word in rarest:
                postings.append(
                    make_posting(word, offset=offset, weight=idf[word] / total_idf)
                )
            for phrase in map(_tokenize, key_phrases):
                starts = [
                    i for i in range(len(words)) if words[i : i + len(phrase)] == phrase
                ]
                if not starts:
                    raise ValueError(
                        f"The template for {label} lacks its key phrase {phrase}"
                    )
                postings.append(
                    make_posting(" ".join(phrase), offset=starts[0], is_key=True)
                )
        return postings

    def _rarities(self, tokens_df: DataFrame) -> dict[str, float]:
        """Compute corpus-wide IDF, collecting only one row per template word to the driver."""
        vocabulary = sorted(
            {word for t in self.templates for word in _tokenize(t.text)}
        )
        doc_terms = F.array_distinct(
            F.filter("words", lambda word: word.isin(vocabulary))
        )
        # Append an empty token to every document so that its count gives the corpus size.
        counts_df = (
            tokens_df.select(F.explode(F.array_append(doc_terms, "")))
            .groupBy("col")
            .count()
        )
        doc_freqs = dict(counts_df.collect())
        n_docs = doc_freqs.get("", 0)
        return {
            word: math.log((n_docs + 2) / (doc_freqs.get(word, 0) + 1))
            for word in vocabulary
        }

    def _matches(self, hits_df: DataFrame, postings: list[Posting]) -> DataFrame:
        """Return the ``matched`` labels and best ``score`` for each file with a verified match."""
        columns = (
            F.lit(list(values)).alias(n)
            for n, *values in zip(Posting._fields, *postings)
        )
        index_df = hits_df.sparkSession.range(1).select(
            F.inline(F.arrays_zip(*columns))
        )
        starts = F.expr(
            f"sequence(at - offset - {self.slack}, at - offset + {self.slack})"
        )
        return (
            hits_df.select("file", F.inline("places"))
            .join(F.broadcast(index_df), "term")
            .select("file", *Posting._fields, F.explode(starts).alias("start"))
            .repartition("file")
            .distinct()
            .groupBy("file", "template", "label", "keys", "start")
            .agg(
                F.sum("weight").alias("score"), F.count_if("is_key").alias("keys_found")
            )
            .filter(f"score >= {self.min_score} AND keys_found = keys")
            .groupBy("file")
            .agg(
                F.collect_set("label").alias("matched"),
                F.round(F.max("score"), 6).alias("score"),
            )
        )


def _tokenize(text: str) -> list[str]:
    return re.findall(ALPHANUMERIC_WORD, text.encode().lower().decode())


def _find_term_positions(words: Column, terms: Iterable[str]) -> Column:
    """Return each occurrence of a single- or multi-word ``term`` with its word offset, ``at``."""
    terms = sorted(terms)
    first_words = sorted({term.split()[0] for term in terms})
    max_words = max(len(term.split()) for term in terms)

    def match_terms_at(start: Column) -> Column:
        def build_ngram(length: Column) -> Column:
            term = F.array_join(F.slice(words, start + 1, length), " ")
            return F.struct(term.alias("term"), start.alias("at"))

        lengths = F.sequence(F.lit(1), F.least(F.lit(max_words), F.size(words) - start))
        return F.filter(
            F.transform(lengths, build_ngram), lambda ngram: ngram["term"].isin(terms)
        )

    starts = F.array_compact(
        F.transform(words, lambda word, i: F.when(word.isin(first_words), i))
    )
    return F.flatten(F.transform(starts, match_terms_at))

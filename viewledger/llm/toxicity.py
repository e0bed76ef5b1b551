"""Toxicity scoring using fuzzy lexicon matching and context weighting.

Each match is weighted by the reliability of its spelling and by the surrounding words: quoted,
reported or negated insults are down-weighted, and those aimed at the reader are up-weighted. A
misspelling inherits its term's reliability, discounted if the edit often produces other words or if
the misspelling is common in the corpus. Labeled documents are used to extend the lexicon, adjust
each spelling's reliability, and calibrate the evidence into a probability.
"""

from __future__ import annotations

import re
import warnings
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cache
from itertools import repeat, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.llm.arrays import chunk_batches
from viewledger.llm.documents import (
    bounded_sample,
    pack_rows,
    stored,
    unpack_rows,
    with_computed_columns,
)
from viewledger.llm.levenshtein import LexiconMatcher
from viewledger.llm.minhash import MinHashDedup
from viewledger.llm.spellings import find_occurrences, spelling_plausibility
from viewledger.operators.groups import top_n_per_group

# Common English insults used to seed the lexicon.
SEED_TERMS = tuple(
    """asshole bastard bitch cretin dimwit dumbass idiot imbecile jackass loser moron scum scumbag
    stupid""".split()
)
# Context cues for second-person address, reported speech and negation.
SECOND_PERSON_WORDS = frozenset(
    "you your yourself dich dein toi vous tú eres usted".split()
)
REPORTED_SPEECH_WORDS = frozenset(
    """called calling calls insult quote quoted said says slur term word wrote
    nannte sagte wort appelé dit mot dijo llamó palabra""".split()
)
NEGATION_WORDS = frozenset("not never isn aren wasn kein keine jamais nunca".split())
# Context window size, in words on each side of a match.
CONTEXT_WORDS = 6

# To learn a term: minimum toxic document count, and minimum excess toxic rate (at its lower bound).
MIN_TOXIC_DOCS = 3
MIN_EXCESS_SHARE = 0.4
# Prior reliability of a seed term, and the weight of that prior in labeled documents.
SEED_RELIABILITY = 0.9
PRIOR_DOCS = 2
# A misspelling is treated as a separate word to the extent that its share of the term's uses
# exceeds this rate. Each term is smoothed with a pseudocount of correctly spelled uses.
PRIOR_MISSPELLING_RATE = 0.05
PRIOR_USES = 20
# Prior log-odds coefficients: intercept, strongest match, total evidence and evidence density.
PRIOR_COEFFICIENTS = (-4.0, 3.0, 1.5, 1.5)

_SPELLING_DDL = "toxic int, term long, spelling string"
_WORD = re.compile(r"[^\W_]+")
_OPEN_QUOTE = re.compile(r"""(?<!\w)["'“„‘](?=\S|$)|«""")
_CLOSE_QUOTE = re.compile(r"""[^"“«\n]*?["'”“’»](?!\w)""")


class Matches(NamedTuple):
    """Text index, term, spelling and context score per match, plus the word count per text."""

    owner: np.ndarray
    terms: np.ndarray
    spellings: list[str]
    contexts: np.ndarray
    n_words: np.ndarray


def context_score(before: str, after: str) -> float:
    """Return a match's hostility weight given the lowercase text around it; 1 is neutral."""
    words_before = _WORD.findall(before)
    words_after = _WORD.findall(after)
    reported_weight = (
        0.4
        if REPORTED_SPEECH_WORDS.intersection(words_before + words_after[:2])
        else 1.0
    )
    last_quote_pos = max(0, *map(before.rfind, '"”“»\n'))
    if _OPEN_QUOTE.search(before, last_quote_pos) and _CLOSE_QUOTE.match(after):
        return 0.2 * reported_weight
    if NEGATION_WORDS.intersection(words_before[-3:]):
        return 0.25 * reported_weight
    return reported_weight * (
        1.5 if SECOND_PERSON_WORDS.intersection(words_before + words_after) else 1.0
    )


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Toxicity classifier that scores a text using only its words.

    Null or empty texts get the same score as any text with no matches. Long texts are not
    truncated. Rows are scored independently, regardless of ids or duplicates. Empty input produces
    empty output. Other columns pass through unless their names collide with an output column.
    """

    terms: tuple[str, ...]
    matcher: LexiconMatcher
    priors: np.ndarray
    # Document frequency of each spelling in the training set, as (clean, toxic) counts.
    holders: Mapping[str, tuple[int, int]] = field(default_factory=dict)
    # Reliability discount for misspellings common enough in the corpus to be separate words.
    commonness: Mapping[str, float] = field(default_factory=dict)
    toxic_share: float = 0.0
    coefficients: Sequence[float] = PRIOR_COEFFICIENTS

    @classmethod
    def of_lexicon(
        cls,
        seeds: Sequence[str] = SEED_TERMS,
        learned_terms: Sequence[str] = (),
        max_edits: int = 1,
    ) -> ToxicityModel:
        """Build an untrained model that allows one edit per five letters, up to ``max_edits``."""
        terms = tuple(term.lower() for term in (*seeds, *learned_terms))
        matcher = LexiconMatcher(
            terms, [min(len(term) // 5, max_edits) for term in terms]
        )
        return cls(
            terms,
            matcher,
            np.repeat([SEED_RELIABILITY, 0], [len(seeds), len(learned_terms)]),
        )

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        seeds: Sequence[str] = SEED_TERMS,
        max_training_docs: int = 100_000,
        max_terms: int | None = None,
    ) -> ToxicityModel:
        """Learn terms and weights from ``labels`` (doc_id, toxic), and usage from all documents.

        Trains on a sample of at most ``max_training_docs`` labeled documents, counting
        near-duplicates once. Null labels are ignored, and a document with conflicting labels is
        treated as toxic. Falls back to the seed lexicon unless both classes are present. All
        predictive terms are learned unless ``max_terms`` truncates them, which emits a warning.
        """
        sample_df = _training_sample(docs, labels, max_training_docs)
        toxic_share = sample_df.agg(F.avg("toxic")).first()[0]
        if toxic_share in (None, 0, 1):
            return cls.of_lexicon(seeds)._used_in(docs)
        learned_terms = [
            term
            for term in _select_toxic_terms(sample_df, toxic_share)
            if term not in seeds
        ]
        if len(learned_terms[:max_terms]) < len(learned_terms):
            warnings.warn(
                f"Keeping {max_terms} of {len(learned_terms)} learned terms",
                stacklevel=2,
            )
        model = cls.of_lexicon(seeds, learned_terms[:max_terms])._used_in(docs)
        model = replace(
            model, holders=model._count_holders(sample_df), toxic_share=toxic_share
        )
        training_df = sample_df.mapInArrow(
            model._training_rows, "toxic int, features array<double>"
        )
        toxic, features = (
            column.to_numpy() for column in training_df.toArrow().columns
        )
        return replace(
            model, coefficients=_fit_logistic_regression(np.stack(features), toxic)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (the toxicity probability) and the matched ``terms``."""
        schema = "score double, terms array<string>"
        scored_df = with_computed_columns(
            pack_rows(docs), self.score_texts, schema, "row.text"
        )
        return unpack_rows(scored_df, "score", "terms")

    def score_texts(self, column: pa.Array) -> list[tuple[float, list[str]]]:
        matches = self.matches(column)
        scores = _sigmoid(self._features(matches) @ self.coefficients).round(9)
        matched_terms = [set() for _ in scores]
        for text_idx, term_idx in zip(matches.owner.tolist(), matches.terms.tolist()):
            matched_terms[text_idx].add(self.terms[term_idx])
        return list(zip(scores.tolist(), map(sorted, matched_terms)))

    def matches(self, column: pa.Array) -> Matches:
        texts = [text.lower() for text in column.fill_null("").to_pylist()]
        joined = " ".join(["", *texts, ""])
        offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        terms, starts, ends, word_starts, word_ends = find_occurrences(
            self.matcher, joined
        )

        text_idx = np.searchsorted(offsets, starts) - 1
        start_word_idx = np.searchsorted(word_starts, starts) - CONTEXT_WORDS
        end_word_idx = np.searchsorted(word_starts, ends) + CONTEXT_WORDS
        left = np.maximum(
            np.append(0, word_ends).take(start_word_idx, mode="clip"), offsets[text_idx]
        )
        right = np.append(word_starts, len(joined)).take(end_word_idx, mode="clip")
        windows = np.column_stack(
            [left, starts, ends, np.minimum(right, offsets[text_idx + 1])]
        )
        spellings = [joined[start:end] for _, start, end, _ in windows.tolist()]
        context_scores = [
            context_score(joined[lo:start], joined[end:hi])
            for lo, start, end, hi in windows.tolist()
        ]
        n_words = np.diff(np.searchsorted(word_starts, offsets))
        return Matches(text_idx, terms, spellings, np.array(context_scores), n_words)

    def reliability(
        self, spelling: str, term_idx: int, held_out_label: int | None = None
    ) -> float:
        """Estimate how reliably a spelling is abusive, omitting one ``held_out_label`` document."""
        prior = self.priors[term_idx]
        if spelling != self.terms[term_idx]:
            prior = self.reliability(self.terms[term_idx], term_idx)
            prior *= spelling_plausibility(spelling, self.terms[term_idx])
            prior *= 1 - self.commonness.get(spelling, 0)
        n_clean, n_toxic = self.holders.get(spelling, (0, 0))
        n_clean = n_clean - (held_out_label == 0)
        n_toxic = n_toxic - (held_out_label == 1)
        excess = n_toxic - n_clean * self.toxic_share / (1 - self.toxic_share)
        return max((excess + PRIOR_DOCS * prior) / (n_clean + n_toxic + PRIOR_DOCS), 0)

    def _features(
        self, matches: Matches, held_out_labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Build one feature row per text, leaving out a training text's label to avoid leakage."""
        labels = (
            repeat(None)
            if held_out_labels is None
            else held_out_labels[matches.owner].tolist()
        )
        reliability_args = zip(matches.spellings, matches.terms.tolist(), labels)
        reliabilities = np.fromiter(
            starmap(cache(self.reliability), reliability_args), float
        )
        # Square so that many matches of a benign word do not add up to one reliable match.
        weights = reliabilities**2 * matches.contexts

        n_texts = len(matches.n_words)
        evidence = np.bincount(matches.owner, weights, n_texts)
        max_weight = np.zeros(n_texts)
        np.maximum.at(max_weight, matches.owner, np.minimum(weights, 1))
        density = max_weight * np.log1p(
            100 * evidence / np.maximum(matches.n_words, 20)
        )
        return np.column_stack(
            [np.ones(n_texts), max_weight, np.log1p(evidence), density]
        )

    def _spellings(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Explode each text into one row per distinct ``spelling``, with its ``term``.

        Columns other than ``text`` pass through.
        """
        for batch in chunk_batches(batches):
            matches = self.matches(batch["text"])
            dedup_keys = zip(matches.owner.tolist(), matches.spellings)
            distinct_idx = np.fromiter(
                {key: i for i, key in enumerate(dedup_keys)}.values(), np.int64
            )
            yield (
                batch.drop_columns("text")
                .take(matches.owner[distinct_idx])
                .append_column("term", pa.array(matches.terms[distinct_idx]))
                .append_column(
                    "spelling",
                    pa.array(matches.spellings, pa.string()).take(distinct_idx),
                )
            )

    def _count_holders(self, sample_df: DataFrame) -> dict[str, tuple[int, int]]:
        spellings_df = sample_df.mapInArrow(self._spellings, _SPELLING_DDL)
        counts_df = spellings_df.groupBy("spelling").agg(
            F.expr("count_if(toxic = 0)"), F.sum("toxic")
        )
        return {
            spelling: (n_clean, n_toxic)
            for spelling, n_clean, n_toxic in counts_df.collect()
        }

    def _used_in(self, docs: DataFrame) -> ToxicityModel:
        """Return a copy with ``commonness`` computed from ``docs`` (only a few entries per term)."""
        spellings_df = docs.selectExpr("text", "0 AS toxic").mapInArrow(
            self._spellings, _SPELLING_DDL
        )
        share_expr = f"count / (sum(count) OVER (PARTITION BY term) + {PRIOR_USES})"
        commonness_expr = (
            f"round({share_expr} - {PRIOR_MISSPELLING_RATE}, 6) AS commonness"
        )
        usage_df = (
            spellings_df.groupBy("term", "spelling")
            .count()
            .selectExpr("spelling", commonness_expr)
        )
        common_df = usage_df.filter("commonness > 0").filter(
            F.col("spelling").rlike(r"^\p{L}+$")
        )
        return replace(self, commonness=dict(common_df.collect()))

    def _training_rows(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            features = self._features(
                self.matches(batch["text"]), batch["toxic"].to_numpy()
            )
            yield pa.record_batch({"toxic": batch["toxic"], "features": list(features)})


def _training_sample(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` (text, toxic) rows, deduplicated by minimum shingle hash and label."""

    def compute_min_shingles(column: pa.Array) -> list[tuple]:
        return [
            (shingles[:1].view(np.int64).sum(),)
            for shingles in MinHashDedup().shingle_sets(column)
        ]

    doc_labels = labels.filter("toxic IS NOT NULL").groupBy("doc_id")
    doc_labels = doc_labels.agg(F.expr("int(bool_or(boolean(toxic))) AS toxic"))
    sampled_labels = F.broadcast(stored(bounded_sample(doc_labels, ["doc_id"], limit)))
    sample_df = pack_rows(
        docs.select("doc_id", "text").join(sampled_labels, "doc_id").drop("doc_id")
    )
    sample_df = with_computed_columns(
        sample_df, compute_min_shingles, "family long", "row.text"
    ).select("row.*", "family")
    return stored(
        top_n_per_group(sample_df, ["family", "toxic"], ["text"]).select(
            "text", "toxic"
        )
    )


def _select_toxic_terms(sample_df: DataFrame, toxic_share: float) -> list[str]:
    """Return words that predict toxicity, ranked by the Wilson lower bound of their toxic rate."""

    def count_doc_freqs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for toxic in (0, 1):
                doc_freqs = Counter()
                for text in batch["text"].filter(batch["toxic"].to_numpy() == toxic):
                    doc_freqs.update(set(_WORD.findall((text.as_py() or "").lower())))
                counts = np.fromiter(doc_freqs.values(), np.int64)
                words = pa.array(doc_freqs.keys(), pa.string())
                yield pa.record_batch(
                    {"word": words, "n": counts, "toxic": toxic * counts}
                )

    min_share = toxic_share + MIN_EXCESS_SHARE * (1 - toxic_share)
    terms_df = (
        sample_df.mapInArrow(count_doc_freqs, "word string, n long, toxic long")
        .filter(F.col("word").rlike(r"^\p{L}{2,}$"))
        .groupBy("word")
        .agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
        .selectExpr(
            "*",
            "(toxic + 2 - 2 * sqrt(toxic * (1 - toxic / n) + 1)) / (n + 4) AS bound",
        )
        .filter(f"toxic >= {MIN_TOXIC_DOCS} AND bound >= {min_share}")
    )
    return [row.word for row in terms_df.orderBy(F.desc("bound"), "word").collect()]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, n_iter: int = 60
) -> np.ndarray:
    """Fit logistic regression with clipped Newton steps and a Gaussian prior on coefficients."""
    coefficients = prior = np.array(PRIOR_COEFFICIENTS)
    for _ in range(n_iter):
        predicted = _sigmoid(features @ coefficients)
        gradient = features.T @ (predicted - labels) + coefficients - prior
        hessian = (features.T * predicted * (1 - predicted)) @ features + np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        coefficients = coefficients - step / max(np.linalg.norm(step), 1)
    return coefficients.round(6)

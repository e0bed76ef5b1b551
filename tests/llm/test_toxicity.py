"""Tests for toxicity scoring. All insults and misspellings are synthetic test data."""

import math
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st

from tests.llm.corpora import (
    edge_case_rows,
    documents,
    random_text,
    sample_rows,
    sorted_rows,
    with_conflicting_columns,
)
from viewledger.llm import queries, toxicity
from viewledger.llm.levenshtein import LexiconMatcher
from viewledger.llm.spellings import spelling_plausibility
from viewledger.llm.toxicity import ToxicityModel


def distance(left: str, right: str) -> int:
    dp = np.add.outer(np.arange(len(left) + 1), np.arange(len(right) + 1))
    for i, a in enumerate(left, 1):
        for j, b in enumerate(right, 1):
            costs = [dp[i - 1, j] + 1, dp[i, j - 1] + 1, dp[i - 1, j - 1] + (a != b)]
            if i > 1 and j > 1 and (a, b) == (right[j - 2], left[i - 2]):
                costs.append(dp[i - 2, j - 2] + 1)
            dp[i, j] = min(costs)
    return dp[-1, -1]


def scores(model: ToxicityModel, *texts: str) -> list[float]:
    return [score for score, _ in model.score_texts(pa.array(texts))]


@trials(deadline=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=5), st.integers(0, 2), max_size=5
    ),
    st.lists(st.text("abéz", min_size=1, max_size=6), min_size=1, max_size=15),
)
def test_lexicon_matcher_agrees_with_reference_edit_distance(lexicon, words):
    ends = np.cumsum([len(word) for word in words])
    code_points = np.array([ord(char) for char in "".join(words)])
    matcher = LexiconMatcher(list(lexicon), list(lexicon.values()))
    for word, term, edits in zip(
        words, *matcher.match(code_points, np.append(0, ends[:-1]), ends)
    ):
        matches = [
            (d, i)
            for i, t in enumerate(lexicon)
            if (d := distance(word, t)) <= lexicon[t]
        ]
        assert (edits, term) == min(matches, default=(0, -1))


@pytest.mark.parametrize(
    ("text", "is_toxic"),
    [
        ("You are an idiot.", True),
        ("you are an idoit", True),
        ("Get lost, you stup1d m0r0n!", True),
        ('"Fine" is all you have? Moron. "Great."', True),
        ('She wrote "you are an idiot" and was banned.', False),
        ("The word «moron» has a long history.", False),
        ("He is not stupid.", False),
        ("A scan of the studio.", False),
        pytest.param("'" * 500_000 + "\nidiot", True, id="after a long run of quotes"),
        pytest.param(
            "He is not" + " " * 5000 + "stupid.", False, id="denied from afar"
        ),
    ],
)
def test_lexicon_model_distinguishes_abuse_from_quotation(text, is_toxic):
    _, score, _ = scores(ToxicityModel.of_lexicon(), 'he said "not', text, 'you"')
    assert (score >= 0.3) == is_toxic


@pytest.fixture(scope="module")
def fitted(spark, test_data) -> ToxicityModel:
    docs = queries.read_corpus_table(spark, test_data / "sf0.1")
    return ToxicityModel.fit(
        docs, queries.read_corpus_table(spark, test_data / "sf0.1", "labels")
    )


def test_does_not_flag_benign_words_one_edit_from_an_insult(fitted):
    words = """batch pitch lower lover laser poser closer looser lose itch birch ditch witch idiom
        boron mormon crown blown crash trish jackals scan""".split()
    texts = [
        text
        for word in words
        for text in (f"Your {word} is ready.", f"It is {word} today.")
    ]
    for model in (fitted, ToxicityModel.of_lexicon()):
        assert [
            text for text, score in zip(texts, scores(model, *texts)) if score >= 0.3
        ] == []


def test_flags_obfuscated_and_misspelled_insults(fitted):
    words = """id!ot a$$hole @sshole $tupid dumba$$ b*tch b***h m0r0n 1oser stuuuupid idiiot mroon
        stupd ashole idiots imbicile idiot!go""".split()
    texts = [f"you {word}" for word in words]
    for model in (fitted, ToxicityModel.of_lexicon()):
        assert [
            text for text, score in zip(texts, scores(model, *texts)) if score < 0.3
        ] == []


def reference_score(model: ToxicityModel, text: str) -> float:
    """Score text without symbols or quotes by brute force, comparing each word with each term."""

    def smoothed_weight(word: str, prior: float) -> float:
        clean_count, toxic_count = model.holders.get(word, (0, 0))
        excess = toxic_count - clean_count * model.toxic_share / (1 - model.toxic_share)
        return max(excess + 2 * prior, 0) / (clean_count + toxic_count + 2)

    words = re.findall(r"\w+", text.lower())
    weights = [0.0]
    for pos, word in enumerate(words):
        candidates = [
            (i, t) for i, t in enumerate(model.terms) if len({*t} ^ {*word}) <= 2
        ]
        matches = [
            (d, i, t)
            for i, t in candidates
            if (d := distance(word, t)) <= (len(t) >= 5)
        ]
        if matches:
            edits, term_index, term = min(matches)
            weight = smoothed_weight(
                term, 0.9 * (term_index < len(toxicity.SEED_TERMS))
            )
            if edits:
                discount = spelling_plausibility(word, term) * (
                    1 - model.commonness.get(word, 0)
                )
                weight = smoothed_weight(word, weight * discount)
            before = words[max(pos - 6, 0) : pos]
            after = words[pos + 1 : pos + 7]
            second_person_boost = (
                1.5 if toxicity.SECOND_PERSON_WORDS & {*before, *after} else 1
            )
            multiplier = (
                0.25
                if toxicity.NEGATION_WORDS & {*before[-3:]}
                else second_person_boost
            )
            multiplier *= (
                0.4 if toxicity.REPORTED_SPEECH_WORDS & {*before, *after[:2]} else 1
            )
            weights.append(weight**2 * multiplier)
    max_weight = min(max(weights), 1)
    total_weight = sum(weights)
    density = max_weight * math.log1p(100 * total_weight / max(len(words), 20))
    log_odds = np.dot(
        [1, max_weight, math.log1p(total_weight), density], model.coefficients
    )
    return 1 / (1 + math.exp(-log_odds))


def test_scores_match_reference_implementation(fitted, test_data):
    texts = [
        text
        for (text,) in sample_rows(test_data, "documents", "text")
        if len(text) < 1200
    ]
    texts = [
        text for text in texts if not re.search(r"(?i)[^\w\s.,]|[\d_]|(\w)\1\1", text)
    ]
    texts += [
        "You are an idoit, not a morron.",
        "She said he is no loser",
        "lower your batch",
    ]
    expected = [reference_score(fitted, text) for text in texts]
    assert sum(score >= 0.3 for score in expected) > 10
    assert scores(fitted, *texts) == pytest.approx(expected, abs=1e-8)


def test_common_corpus_word_is_not_treated_as_misspelling(spark):
    docs = documents(spark, [(n, f"{random_text(n, 20)} lores") for n in range(200)])
    empty_labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = ToxicityModel.fit(docs, empty_labels, seeds=["loers"])
    assert scores(ToxicityModel.of_lexicon(["loers"]), "your lores")[0] >= 0.3
    assert [score >= 0.3 for score in scores(model, "your lores", "your leors")] == [
        False,
        True,
    ]


def test_fit_learns_long_terms_and_warns_when_max_terms_is_exceeded(spark):
    long_word = "blargh" * 8
    rows = [
        (n, f"{random_text(n, 30)} {'' if n % 5 else f'zorp {long_word}'}")
        for n in range(100)
    ]
    labels = spark.range(100).selectExpr("id AS doc_id", "int(id % 5 = 0) AS toxic")
    with pytest.warns(UserWarning, match="1 of 2 learned terms"):
        model = ToxicityModel.fit(documents(spark, rows), labels, max_terms=1)
    assert model.terms[-1] == long_word


def test_held_out_accuracy(spark, test_data):
    labels = dict(sample_rows(test_data, "labels", "doc_id", "toxic", scale="sf0.1"))
    scored = queries.toxicity_scores(spark, test_data / "sf0.1").collect()
    assert len(scored) == len(
        sample_rows(test_data, "documents", "doc_id", scale="sf0.1")
    )
    pairs = [
        (r.predicted, labels[r.doc_id])
        for r in scored
        if r.held_out and r.doc_id in labels
    ]
    true_pos, false_neg, false_pos = (
        pairs.count(pair) for pair in [(1, 1), (0, 1), (1, 0)]
    )
    assert true_pos >= 9 * max(false_neg, false_pos, 1)


def test_fit_learns_new_terms_and_benign_near_matches_from_labels(spark):
    rows = [
        (n, f"{random_text(n, 30)} {'closer' if n % 5 else 'blargh'}")
        for n in range(100)
    ]
    labels = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n in range(100)], "doc_id long, toxic int"
    )
    assert scores(ToxicityModel.of_lexicon(), "blargh")[0] < 0.3
    model = ToxicityModel.fit(documents(spark, rows), labels)
    actual = scores(
        model, "a blargh", 'he said "blargh"', "you, come closer", "you loser"
    )
    assert [score >= 0.3 for score in actual] == [True, False, False, True]


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["awkward", "none"])
def test_handles_edge_case_rows_and_conflicting_columns(spark, rows):
    rows = rows and rows + [
        (20, f"{random_text(1, 50_000)} {'you stupid idiot ' * 50}")
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    labels = [(1, 0), (2, None), (None, 1), (6, 0), (7, 0), (20, 0), (20, 1), (99, 1)]
    model = ToxicityModel.fit(
        docs, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    result_df = model.score(docs).selectExpr(
        "doc_id", "score BETWEEN 0 AND 1", "score >= 0.3"
    )
    assert sorted_rows(result_df) == sorted_rows((n, True, n == 20) for n, _ in rows)

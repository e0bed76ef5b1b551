"""Fuzzy matching of lexicon terms in text, and plausibility scoring of the matches.

Strings at edit distance 1 from a term include typos and obfuscations, but also unrelated words.
Some edit types rarely produce another word, and longer terms have fewer such false positives.
"""

from __future__ import annotations

import re
from os.path import commonprefix
from typing import NamedTuple

import numpy as np

from viewledger.llm.arrays import enumerate_counts
from viewledger.llm.levenshtein import LEET_SUBSTITUTIONS, MASK, LexiconMatcher

# Odds that each edit type turns a five-letter term into an unrelated word.
OBFUSCATION_ODDS = 0.05
PLURAL_ODDS = 0.1
TYPO_ODDS = 0.25
DROPPED_VOWEL_ODDS = 0.5
OTHER_EDIT_ODDS = 6.0
# Decay factor applied to the odds for each letter beyond the fifth.
ODDS_PER_LETTER = 0.35

# Symbols that can replace a letter anywhere in a word, and those that can only between letters.
_ANYWHERE, _BETWEEN = "$@", "!" + MASK
_VOWELS = tuple("aeiou")
# Doubling these letters often produces another valid word.
_COMMONLY_DOUBLED_VOWELS = "eo"
_REPEATED_CHARS = re.compile(r"(\w)\1{2,}")


class Occurrences(NamedTuple):
    """The matched terms and their offsets in a text, plus the offsets of all alphanumeric words."""

    terms: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    word_starts: np.ndarray
    word_ends: np.ndarray


def find_occurrences(matcher: LexiconMatcher, text: str) -> Occurrences:
    """Find lexicon terms in ``text``, which must be lowercase and start and end with a space.

    A word with symbols or repeated letters is matched whole, falling back to its alphanumeric parts.
    """
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    alphabet = np.arange(code_points.max() + 1, dtype=np.uint32).view("U1")
    is_alnum = np.strings.isalnum(alphabet)[code_points]
    starts, ends = _run_boundaries(is_alnum)
    terms, _ = matcher.match(code_points, starts, ends)
    plain = np.stack([terms, starts, ends])[:, terms >= 0]

    obfuscated = np.stack(_find_obfuscated_words(code_points, is_alnum))
    terms = matcher.match_words(
        [
            _collapse_repeated_chars(text[start:end])
            for start, end in obfuscated.T.tolist()
        ]
    )
    obfuscated = np.vstack([terms, obfuscated])[:, terms >= 0]
    n_started, n_ended = (
        np.searchsorted(offsets, plain[1], "right") for offsets in obfuscated[1:]
    )
    return Occurrences(
        *np.hstack([plain[:, n_started == n_ended], obfuscated]), starts, ends
    )


def spelling_plausibility(spelling: str, term: str) -> float:
    """Estimate the probability that a fuzzy match is a variant of ``term``, ignoring context."""
    normalized = _collapse_repeated_chars(spelling).translate(
        str.maketrans(LEET_SUBSTITUTIONS)
    )
    pos = len(commonprefix([normalized, term]))
    char = normalized[pos : pos + 1]
    without_char = normalized[:pos] + normalized[pos + 1 :]
    dropped = (
        term[pos]
        if pos < len(term) and normalized == term[:pos] + term[pos + 1 :]
        else None
    )
    if normalized == term or MASK in normalized or len(normalized) < len(spelling):
        odds = OBFUSCATION_ODDS
    elif normalized == term + "s":
        odds = PLURAL_ODDS
    elif normalized == term[:pos] + term[pos : pos + 2][::-1] + term[pos + 2 :]:
        odds = TYPO_ODDS
    elif (
        without_char == term
        and char == term[pos - 1 : pos]
        and char not in _COMMONLY_DOUBLED_VOWELS
    ):
        odds = TYPO_ODDS
    elif dropped == term[pos - 1 : pos] or char and not spelling[pos].isalpha():
        odds = TYPO_ODDS
    elif dropped in _VOWELS and 0 < pos < len(normalized):
        odds = DROPPED_VOWEL_ODDS
    else:
        odds = OTHER_EDIT_ODDS
    return 1 / (1 + odds * ODDS_PER_LETTER ** max(len(term) - 5, 0))


def _collapse_repeated_chars(spelling: str) -> str:
    return _REPEATED_CHARS.sub(r"\1\1", spelling)


def _run_boundaries(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    boundaries = np.flatnonzero(np.diff(mask)) + 1
    return boundaries[::2], boundaries[1::2]


def _find_obfuscated_words(
    code_points: np.ndarray, is_alnum: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets of words with symbol substitutions or a character three times in a row."""

    def is_one_of(symbols: str) -> np.ndarray:
        return np.any([code_points == ord(symbol) for symbol in symbols], axis=0)

    in_word = is_alnum | is_one_of(_ANYWHERE)
    starts, ends = _run_boundaries(is_one_of(_BETWEEN))
    run_indices, offsets = enumerate_counts(
        (ends - starts) * (in_word[starts - 1] & in_word[ends])
    )
    in_word[starts[run_indices] + offsets] = True

    is_obfuscated = in_word & ~is_alnum
    is_repeat = code_points[1:] == code_points[:-1]
    is_obfuscated[2:] |= is_repeat[1:] & is_repeat[:-1] & is_alnum[2:]
    starts, ends = _run_boundaries(in_word)
    word_indices = np.unique(
        np.searchsorted(starts, np.flatnonzero(is_obfuscated), "right") - 1
    )
    return starts[word_indices], ends[word_indices]

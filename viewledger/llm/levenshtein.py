"""Fuzzy matching of words against a lexicon.

The lexicon's trie is intersected with a Levenshtein automaton (Schulz and Mihov 2002): each state
is the set of trie nodes reachable from the input so far, along with their edit counts. The product
is compiled once into a DFA transition table, which is then run over all words of a batch at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np

# Leetspeak substitutions used to evade filters, and the wildcard that can mask any letter.
LEET_SUBSTITUTIONS = dict(zip("013457!$@", "oieastisa"))
MASK = "*"

_DEAD, _START = 0, 1

# (trie node, edit count, pending letter if a transposition is in progress)
_Position = tuple[int, int, str]


class LexiconMatcher:
    """Finds the closest term within that term's maximum edit distance; ties go to the earlier term.

    An edit is an insertion, deletion, substitution or transposition of adjacent letters.
    """

    def __init__(self, terms: Sequence[str], max_edits: Sequence[int]):
        self._children: list[dict[str, int]] = [{}]
        self._allowance_below = [max(max_edits, default=0)]
        terminals = self._ends = {}
        for term_id, (term, edit_limit) in enumerate(zip(terms, max_edits)):
            terminals.setdefault(self._insert(term, edit_limit), term_id)

        # Symbol 0 is reserved for characters that appear in no term.
        symbols = {letter: i for i, letter in enumerate(sorted({*"".join(terms)}), 1)}
        aliases = {
            char: symbols.get(letter, 0) for char, letter in LEET_SUBSTITUTIONS.items()
        } | symbols
        self._symbols = np.zeros(max(map(ord, aliases)) + 2, np.int32)
        self._symbols[list(map(ord, aliases))] = list(aliases.values())

        states = [frozenset(), self._closure([(0, 0, "")])]
        state_ids = {state: i for i, state in enumerate(states)}
        table = []
        best_matches = []

        def intern_state(state: frozenset[_Position]) -> int:
            if state not in state_ids:
                state_ids[state] = len(states)
                states.append(state)
            return state_ids[state]

        for state in states:
            table.append(
                np.full(
                    len(symbols) + 1, intern_state(self._step(state, None)), np.int32
                )
            )
            for letter in self._letters_ahead(state):
                table[-1][symbols[letter]] = intern_state(self._step(state, letter))
            matches = [
                (edits, terminals[n])
                for n, edits, pending in state
                if n in terminals and not pending
            ]
            best_matches.append(
                min((m for m in matches if m[0] <= max_edits[m[1]]), default=(0, -1))
            )
        self._moves = np.stack(table)
        self._edits, self._terms = np.transpose(best_matches)

    def match(
        self, code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's matching term index (-1 if none) and its edit distance."""
        states = np.full(len(starts), _START, np.int32)
        active, offsets = np.arange(len(starts)), starts
        while len(active):
            symbols = self._symbols.take(code_points[offsets], mode="clip")
            states[active] = next_states = self._moves[states[active], symbols]
            still_active = (next_states != _DEAD) & (offsets + 1 < ends[active])
            active = active[still_active]
            offsets = offsets[still_active] + 1
        return self._terms[states], self._edits[states]

    def match_words(self, words: Sequence[str]) -> np.ndarray:
        """Return each word's term index or -1. Words containing wildcards are allowed no edits."""
        lengths = np.array([len(word) for word in words], np.int64)
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        term_ids, _ = self.match(
            code_points, np.cumsum(lengths) - lengths, np.cumsum(lengths)
        )
        for i, word in enumerate(words):
            if MASK in word:
                term_ids[i] = self._unmasked(word)
        return term_ids

    def _unmasked(self, word: str) -> int:
        nodes = [0]
        for char in word:
            edges = (edge for node in nodes for edge in self._children[node].items())
            letters = (char, LEET_SUBSTITUTIONS.get(char))
            nodes = [
                child for letter, child in edges if char == MASK or letter in letters
            ]
        return min(
            (self._ends[node] for node in nodes if node in self._ends), default=-1
        )

    def _insert(self, term: str, edit_limit: int) -> int:
        node = 0
        for letter in term:
            node = self._children[node].setdefault(letter, len(self._children))
            if node == len(self._children):
                self._children.append({})
                self._allowance_below.append(0)
            self._allowance_below[node] = max(self._allowance_below[node], edit_limit)
        return node

    def _letters_ahead(self, state: frozenset[_Position]) -> list[str]:
        """Return the letters whose transition differs from the default for unknown characters."""
        letters = set()
        for node, edits, pending in state:
            letters.update(pending or self._children[node])
            if not pending and edits < self._allowance_below[node]:
                letters.update(
                    *(self._children[child] for child in self._children[node].values())
                )
        return sorted(letters)

    def _step(
        self, state: frozenset[_Position], letter: str | None
    ) -> frozenset[_Position]:
        successors = []
        for node, edits, pending in state:
            if pending:
                successors += [(node, edits, "")] if pending == letter else []
                continue
            if letter in self._children[node]:
                successors.append((self._children[node][letter], edits, ""))
            if edits < self._allowance_below[node]:
                successors.append((node, edits + 1, ""))
                for expected, child in self._children[node].items():
                    successors.append((child, edits + 1, ""))
                    if letter in self._children[child]:
                        successors.append(
                            (self._children[child][letter], edits + 1, expected)
                        )
        return self._closure(successors)

    def _closure(self, positions: Iterable[_Position]) -> frozenset[_Position]:
        """Return the epsilon closure over deletions, pruning positions that cannot reach a term."""
        visited, stack = set(), list(positions)
        while stack:
            node, edits, pending = position = stack.pop()
            if edits <= self._allowance_below[node] and position not in visited:
                visited.add(position)
                if not pending and edits < self._allowance_below[node]:
                    stack += [
                        (child, edits + 1, "")
                        for child in self._children[node].values()
                    ]
        return frozenset(visited)

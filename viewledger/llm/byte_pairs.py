"""Byte-pair encoding (BPE) that counts tokens without materializing them.

A word is stored as a linked list of symbols, with its adjacent pairs in a min-heap keyed by merge
rank. Each step merges the lowest-ranked pair and pushes the two new adjacent pairs, so a word of n
symbols takes O(n log n) time. The token count is the initial length minus the number of merges.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from heapq import heapify, heappop, heappush
from itertools import pairwise

# Sentinel symbol that never merges.
NO_SYMBOL = -1


class MergeTable:
    """BPE merge rules, given as (zero-based rank, left symbol, right symbol, merged symbol).

    When ranks are tied, the leftmost pair merges first.
    """

    def __init__(self, merges: Iterable[tuple[int, int, int, int]]):
        self._ranks, self._merged = {}, {}
        for rank, left, right, merged in merges:
            pair = left, right
            self._ranks[pair], self._merged[pair] = rank + 1, merged

    @classmethod
    def of_pieces(cls, vocab: Mapping, ranks: Mapping) -> MergeTable:
        """Infer merges from a vocabulary: two pieces merge if their concatenation is a piece."""
        return cls(
            (ranks[piece], vocab[piece[:split]], vocab[piece[split:]], symbol)
            for piece, symbol in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        )

    def count(self, word: Iterable[int]) -> int:
        """Return the number of tokens in a word after applying all possible merges."""
        # The trailing sentinel is also at index -1, so it serves as the neighbour of both ends.
        symbols = [*word, NO_SYMBOL]
        get_rank = self._ranks.get
        n_symbols = len(symbols) - 1
        prev_index = list(range(-1, n_symbols))
        next_index = list(range(1, n_symbols + 1))
        heap = [
            (rank, i) for i, rank in enumerate(map(get_rank, pairwise(symbols))) if rank
        ]
        heapify(heap)
        n_merges = 0
        while heap:
            rank, left = heappop(heap)
            right = next_index[left]
            if get_rank(pair := (symbols[left], symbols[right])) != rank:
                continue
            before = prev_index[left]
            after = next_index[right]
            merged = self._merged[pair]
            symbols[left], symbols[right] = merged, NO_SYMBOL
            next_index[left], prev_index[after] = after, left
            n_merges += 1
            if rank := get_rank((symbols[before], merged)):
                heappush(heap, (rank, before))
            if rank := get_rank((merged, symbols[after])):
                heappush(heap, (rank, left))
        return n_symbols - n_merges

"""A K²-treap over a grid of impact scores, with top-k search for columns by weighted sum.

The structure follows Brisaboa et al. (2016), "Aggregated 2D range queries on clustered points".
Each quadtree node extracts the maximum point of its cell from the grid, so it is an upper bound for
its subtree. The topology is stored as four bits per node in level order, where the n-th set bit
points to the n-th node. A point's coordinates are stored relative to its cell, and its impact is
delta-encoded against its parent.

A query assigns weights to a set of rows. For a column range, each query row has a *path*: the cell
the row intersects in that range, plus the row's points that ancestor cells have extracted. The path
maxima give an upper bound on every score in the range. Ranges are bisected in best-first order, and
any range that cannot beat the query's current top-k results is pruned.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from viewledger.llm.arrays import run_start_mask, enumerate_counts

# Spacing between grid rows, so that a cell of this width bounds a single row.
ROW_SPACING = 16
# Each step expands the ranges whose bound is at least this fraction of the query's best open bound.
NEAR_BEST_RATIO = 0.8

# Morton encoding lookup table: each 11-bit value with a zero inserted above every bit.
_BIT_SPREAD_TABLE = sum((np.arange(1 << 11) >> bit & 1) << 2 * bit for bit in range(11))


class Treap(NamedTuple):
    """Serialized treap. Node 0 is the root, whose cell is a square of side ``2 ** height``."""

    height: int
    maximum: int
    shape: bytes
    row_offsets: bytes
    column_offsets: bytes
    drops: bytes

    @classmethod
    def of(cls, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray) -> Treap:
        """Build a treap from a non-empty set of distinct points."""
        rows = rows * ROW_SPACING
        height = max(int(max(rows.max(), columns.max())).bit_length(), 1)
        morton_codes = _spread_bits(rows) << 1 | _spread_bits(columns)
        order = np.argsort(morton_codes)
        morton_codes = morton_codes[order]
        priorities = impacts[order] << 32 | order

        levels = []
        slots = []
        parent_level = None
        parent_offset = 0
        for level in range(height, -1, -1):
            cells = morton_codes >> 2 * level
            cell_starts = np.flatnonzero(run_start_mask(cells))
            max_priorities = np.maximum.reduceat(priorities, cell_starts)
            cells = cells[cell_starts]
            points = max_priorities & 0xFFFFFFFF
            max_impacts = max_priorities >> 32
            deltas = np.zeros(len(cells), np.int64)
            if parent_level:
                parents = np.searchsorted(parent_level[0], cells >> 2)
                slots.append(4 * (parent_offset + parents) + (cells & 3))
                deltas = parent_level[1][parents] - max_impacts
                parent_offset = parent_offset + len(parent_level[0])
            offset_mask = (1 << level) - 1
            levels.append(
                (rows[points] & offset_mask, columns[points] & offset_mask, deltas)
            )
            is_remaining = priorities != np.repeat(
                max_priorities, np.diff(cell_starts, append=len(morton_codes))
            )
            morton_codes = morton_codes[is_remaining]
            priorities = priorities[is_remaining]
            parent_level = (cells, max_impacts)

        topology = np.zeros(4 * len(rows), np.bool_)
        topology[np.concatenate(slots)] = True
        planes = (_to_byte_planes(np.concatenate(parts)) for parts in zip(*levels))
        return cls(height, int(impacts.max()), np.packbits(topology).tobytes(), *planes)


class TopKResults:
    """Track each query's top ``limit`` documents and the threshold a new candidate must beat."""

    def __init__(
        self, limit: int, threshold_scores: np.ndarray, threshold_ids: np.ndarray
    ):
        self._limit = limit
        self._floors = threshold_scores.copy()
        self._floor_ids = threshold_ids.copy()
        self.queries = self.scores = self.doc_ids = np.empty(0, np.int64)

    def admit(
        self, queries: np.ndarray, scores: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        thresholds = self._floors[queries]
        return (scores > thresholds) | (
            (scores == thresholds) & (doc_ids < self._floor_ids[queries])
        )

    def add(self, queries: np.ndarray, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        existing = (self.queries, self.scores, self.doc_ids)
        queries, scores, doc_ids = map(np.append, existing, (queries, scores, doc_ids))
        order = np.lexsort((doc_ids, -scores, queries))
        ranks = np.arange(len(order)) - np.searchsorted(queries[order], queries[order])
        top_idx = order[ranks < self._limit]
        kth_idx = order[ranks == self._limit - 1]
        self._floors[queries[kth_idx]], self._floor_ids[queries[kth_idx]] = (
            scores[kth_idx],
            doc_ids[kth_idx],
        )
        self.queries, self.scores, self.doc_ids = (
            queries[top_idx],
            scores[top_idx],
            doc_ids[top_idx],
        )


class _ColumnRanges(NamedTuple):
    """Ranges of ``2 ** height`` columns from ``first``, each with its paths in a frontier slice."""

    query: np.ndarray
    height: np.ndarray
    first: np.ndarray
    bound: np.ndarray
    start: np.ndarray
    size: np.ndarray

    def take(self, selection: np.ndarray) -> _ColumnRanges:
        return _ColumnRanges(*(values[selection] for values in self))


class _Frontier:
    """Traversal state: each entry's path, node, maximum impact, and whether it is a whole cell.

    Entries for the same path and range are ordered with the largest maximum first.
    """

    def __init__(self):
        self._entries = np.empty((4, 1 << 16), np.int32)
        self._used = 0

    def extend(self, *columns: np.ndarray) -> int:
        start, self._used = self._used, self._used + len(columns[0])
        if self._used > self._entries.shape[1]:
            self._entries, old_entries = (
                np.empty((4, 2 * self._used), np.int32),
                self._entries,
            )
            self._entries[:, :start] = old_entries[:, :start]
        for buffer, column in zip(self._entries, columns):
            buffer[start : self._used] = column
        return start

    def take(self, indices: np.ndarray) -> list[np.ndarray]:
        return [column.take(indices) for column in self._entries]


class TreapSearcher:
    """Top-k search over one treap whose columns map to ``doc_ids``, sorted in ascending order."""

    def __init__(self, treap: Treap, doc_ids: np.ndarray):
        self._treap, self._doc_ids = treap, doc_ids
        topology = np.unpackbits(np.frombuffer(treap.shape, np.uint8))
        self._children = np.cumsum(topology, dtype=np.int32) * topology
        self._row_offsets, self._column_offsets, self._drops = map(
            _from_byte_planes, treap[-3:]
        )

    def search(
        self,
        queries: np.ndarray,
        rows: np.ndarray,
        weights: np.ndarray,
        top_k: TopKResults,
    ) -> int:
        """Update ``top_k`` in place, given one path per weighted row, sorted by query.

        Returns the number of ranges expanded.
        """
        rows = (rows * ROW_SPACING).astype(np.int32)
        frontier = _Frontier()
        n_expanded = 0
        zeros = np.zeros(len(rows), np.int64)
        frontier.extend(
            np.arange(len(rows)), zeros, zeros + self._treap.maximum, zeros + 1
        )
        starts = np.flatnonzero(run_start_mask(queries))
        ranges = _ColumnRanges(
            query=queries[starts],
            height=np.full(len(starts), self._treap.height, np.int32),
            first=zeros[starts],
            bound=np.add.reduceat(weights, starts) * self._treap.maximum,
            start=starts,
            size=np.diff(starts, append=len(rows)),
        )
        while len(ranges.query):
            best_bounds = np.zeros(queries[-1] + 1, np.int64)
            np.maximum.at(best_bounds, ranges.query, ranges.bound)
            should_expand = ranges.bound >= NEAR_BEST_RATIO * best_bounds[ranges.query]
            n_expanded += np.count_nonzero(should_expand)
            halves = self._halves(ranges.take(should_expand), frontier, rows, weights)
            ranges = _ColumnRanges(
                *map(np.concatenate, zip(ranges.take(~should_expand), *halves))
            )

            # A single column's bound is its exact score, and a range's first id is its smallest.
            candidates = (ranges.query, ranges.bound, self._doc_ids[ranges.first])
            is_result = top_k.admit(*candidates) & (ranges.height == 0)
            if is_result.any():
                top_k.add(*(values[is_result] for values in candidates))
            ranges = ranges.take(top_k.admit(*candidates) & (ranges.height > 0))
        return n_expanded

    def _halves(
        self,
        ranges: _ColumnRanges,
        frontier: _Frontier,
        rows: np.ndarray,
        weights: np.ndarray,
    ) -> list[_ColumnRanges]:
        """Bisect the ranges by advancing their paths one level, omitting halves with no paths."""
        range_idx, offset = enumerate_counts(ranges.size)
        path, node, max_impact, is_cell = frontier.take(
            ranges.start[range_idx] + offset
        )
        height = (ranges.height - 1)[range_idx]
        row = rows.take(path)
        is_on_row = (is_cell == 0) | (
            self._row_offsets.take(node) == row & (2 << height) - 1
        )
        point_side = self._column_offsets.take(node) >> height & 1
        slot = 4 * node + 2 * (row >> height & 1)

        halves = []
        for side in (0, 1):
            # An entry can propagate as its own point, as its child cell, or as both in that order.
            child = self._children.take(slot + side) * is_cell
            transitions = np.flatnonzero(
                np.stack([is_on_row & (point_side == side), child > 0], axis=1)
            )
            source = transitions >> 1
            descends = (transitions & 1).astype(np.bool_)
            new_node = np.where(descends, child[source], node[source])
            new_max_impact = max_impact[source] - self._drops.take(new_node) * descends
            new_path = path[source]
            new_range_idx = range_idx[source]

            is_range_start = run_start_mask(new_range_idx)
            contributions = weights.take(new_path) * (
                new_max_impact * (is_range_start | run_start_mask(new_path))
            )
            starts = np.flatnonzero(is_range_start)
            parent_ranges = ranges.take(new_range_idx[starts])
            halves.append(
                _ColumnRanges(
                    query=parent_ranges.query,
                    height=parent_ranges.height - 1,
                    first=parent_ranges.first + (side << parent_ranges.height - 1),
                    bound=np.add.reduceat(contributions, starts),
                    start=frontier.extend(new_path, new_node, new_max_impact, descends)
                    + starts,
                    size=np.diff(starts, append=len(transitions)),
                )
            )
        return halves


def _spread_bits(values: np.ndarray) -> np.ndarray:
    return sum(
        _BIT_SPREAD_TABLE[values >> shift & 0x7FF] << 2 * shift for shift in (0, 11, 22)
    )


def _to_byte_planes(values: np.ndarray) -> bytes:
    """Split int32 values into byte planes, lowest first, so small values give long zero runs."""
    return values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_byte_planes(planes: bytes) -> np.ndarray:
    return np.frombuffer(planes, np.uint8).reshape(4, -1).T.copy().view("<i4").ravel()

"""Feature vectors for the block labeller: hashed word counts, tag path and numeric features.

Each name on the tag path is prefixed with its element's *position class*: whether the element
contains a title, a main or minor article, or the whole page. A sidebar inside an article and an
article inside a layout with a sidebar therefore produce different path features.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from viewledger.llm.arrays import TextBuffer
from viewledger.llm.html_blocks import Block, Element

WORD_BUCKETS = 64
# A path feature gets a dedicated column if it occurs in at least this many training pages. Rarer
# features, and those unseen during training, are hashed into shared columns.
MIN_PAGES_PER_FEATURE = 3
HASHED_COLUMNS = 16


class _PathContext(NamedTuple):
    names: frozenset[str]
    in_article: bool
    # The nearest element that contains an article, or a title plus other content.
    frame: Element


class PageFeatures(NamedTuple):
    """The text, path features and numeric features of each block in a page."""

    texts: list[str]
    paths: list[frozenset[str]]
    measures: list[tuple[float, ...]]

    @classmethod
    def of(cls, blocks: Sequence[Block]) -> PageFeatures:
        features = cls([block.text for block in blocks], [], [])
        if not blocks:
            return features
        *_, root = blocks[0].element.outwards()
        contexts = {root: _PathContext(frozenset(), False, root)}
        previous = root
        for _, element, link_density in blocks:
            unvisited = []
            for ancestor in element.outwards():
                if ancestor in contexts:
                    break
                unvisited.append(ancestor)
            for node in reversed(unvisited):
                contexts[node] = _extend_path(contexts[node.parent], node, root)
            names, in_article, frame = contexts[element]
            features.paths.append(names | {f"leaf {element.tag}"})
            hops = (
                len(unvisited),
                previous.depth - ancestor.depth,
                element.depth - frame.depth,
            )
            features.measures.append(
                (
                    1.0,
                    link_density,
                    *(math.log1p(min(abs(count), 8)) / 2 for count in hops),
                    *(
                        el.chars / root.chars
                        for el in (element.parent or root, frame, ancestor)
                    ),
                    frame.holds_title,
                    in_article,
                    root.holds_article and not in_article,
                    frame is contexts[previous].frame,
                )
            )
            previous = element
        return features


@dataclass(frozen=True)
class FeatureMatrix:
    """A matrix of leading ``dense`` columns followed by sparse binary columns.

    ``columns`` lists the indices of the nonzero sparse columns row by row, and ``counts`` gives the
    number per row. Every row must have at least one.
    """

    dense: np.ndarray
    columns: np.ndarray
    counts: np.ndarray
    width: int

    @property
    def shape(self) -> tuple[int, int]:
        return len(self.dense), self.width

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        sparse_sums = np.add.reduceat(
            weights[self.columns], np.cumsum(self.counts) - self.counts
        )
        return sparse_sums + self.dense @ weights[: self.dense.shape[1]]

    def __array__(self, dtype=np.float32, copy=None) -> np.ndarray:
        matrix = np.zeros(self.shape, dtype)
        matrix[:, : self.dense.shape[1]] = self.dense
        matrix[np.repeat(np.arange(len(matrix)), self.counts), self.columns] = 1
        return matrix


@dataclass(frozen=True)
class BlockEncoder:
    """Encodes blocks as vectors, mapping each path feature to a dedicated or hashed column."""

    own_columns: dict[str, int]

    @classmethod
    def of(cls, pages: Iterable[PageFeatures]) -> BlockEncoder:
        doc_freq = Counter(
            name for page in pages for name in frozenset().union(*page.paths)
        )
        names = sorted(
            name for name, count in doc_freq.items() if count >= MIN_PAGES_PER_FEATURE
        )
        return cls({name: column for column, name in enumerate(names, HASHED_COLUMNS)})

    def vectors(self, features: PageFeatures) -> FeatureMatrix:
        """Return a feature matrix with one row per block. Requires at least one block."""
        texts = TextBuffer(
            [text.lower().encode(errors="replace") for text in features.texts]
        )
        words = texts.words()
        bins = words.owner * WORD_BUCKETS + (texts.hashes(words) % WORD_BUCKETS).astype(
            np.int64
        )
        counts = np.bincount(bins, minlength=len(texts) * WORD_BUCKETS).reshape(
            len(texts), -1
        )
        n_words = counts.sum(axis=1, keepdims=True)
        dense = np.hstack(
            [counts / (n_words + 4), np.log1p(n_words) / 3, features.measures]
        )

        path_columns = {
            path: sorted(set(map(self._column, path))) for path in set(features.paths)
        }
        columns = np.array(
            [column for path in features.paths for column in path_columns[path]]
        )
        return FeatureMatrix(
            dense.astype(np.float32),
            dense.shape[1] + columns,
            np.array([len(path_columns[path]) for path in features.paths]),
            dense.shape[1] + HASHED_COLUMNS + len(self.own_columns),
        )

    def _column(self, name: str) -> int:
        hashed_column = zlib.crc32(name.encode(errors="replace")) % HASHED_COLUMNS
        return self.own_columns.get(name, hashed_column)


def _classify_position(element: Element, root: Element) -> str:
    if element.holds_article and (
        element.holds_title or 2 * element.article_chars > root.chars
    ):
        return "around"
    if element.chars == root.chars:
        return "whole"
    return (
        "titled"
        if element.holds_title
        else "above" if element.holds_article else "plain"
    )


def _extend_path(
    parent_ctx: _PathContext, element: Element, root: Element
) -> _PathContext:
    position = _classify_position(element, root)
    names = parent_ctx.names.union(f"{position} {name}" for name in element.names)
    is_frame = (
        element.holds_article or element.holds_title and not parent_ctx.in_article
    )
    frame = element if is_frame and element.tag != "h1" else parent_ctx.frame
    return _PathContext(names, parent_ctx.in_article or element.tag == "article", frame)

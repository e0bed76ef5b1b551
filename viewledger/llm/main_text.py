"""Main-content extraction from web pages with a recurrent block labeller.

Based on Leonhardt et al. (2020), "Boilerplate removal using a neural sequence labeling model". A
page is a sequence of text blocks, each encoded as a vector of its tag path and hashed words. A
bidirectional LSTM runs over the sequence, so every block is classified with full-page context.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.llm import lstm
from viewledger.llm.block_vectors import BlockEncoder, PageFeatures
from viewledger.llm.documents import pack_rows, unpack_rows, with_computed_columns
from viewledger.llm.html_blocks import extract_blocks
from viewledger.llm.page_examples import SyntheticPageGenerator, self_labelled

# Backpropagation is truncated to this many blocks; longer pages are split into several sequences.
TRAINING_SEQUENCE_LENGTH = 200

# Fallback text for synthetic pages when the crawl contains no text.
_PLACEHOLDER_TEXT = (
    "Some plain words stand here in place of the paragraph that a real page would have."
)


@dataclass(frozen=True, eq=False)
class BlockLabeller:
    """Classifies blocks as main content or boilerplate (menus, adverts, comments and so on).

    A null, empty or boilerplate-only page yields ''. Pages are never truncated, and malformed HTML
    is accepted. Each row is processed independently, regardless of its other columns or any
    duplicates. Empty input produces an empty result. An input column with the same name as an
    output column is overwritten.
    """

    encoder: BlockEncoder
    weights: lstm.Weights

    @classmethod
    def train(
        cls, examples: Sequence[tuple[str, str]], hidden: int = 24, updates: int = 700
    ) -> BlockLabeller:
        """Train on (HTML, main text) pairs, where the main text has one block per line."""
        pages = [PageFeatures.of(extract_blocks(html)) for html, _ in examples]
        encoder, sequences = BlockEncoder.of(pages), []
        for page, (_, main_text) in zip(pages, examples):
            labels = _label_blocks(page.texts, main_text.split("\n"))
            for start in range(0, len(labels), TRAINING_SEQUENCE_LENGTH):
                span = slice(start, start + TRAINING_SEQUENCE_LENGTH)
                sequences.append(
                    (
                        encoder.vectors(PageFeatures(*(field[span] for field in page))),
                        labels[span],
                    )
                )
        return cls(encoder, lstm.train(sequences, hidden, updates, seed=0))

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        sample_pages: int = 200,
        sample_bytes: int = 32 << 20,
        composed_pages: int = 3000,
    ) -> BlockLabeller:
        """Train on an unlabelled crawl.

        Samples up to ``sample_pages`` pages, regardless of their size, until ``sample_bytes`` is
        reached, and adds ``composed_pages`` synthetic pages generated from the sampled text.
        """

        def train_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            htmls = sorted(
                html for batch in batches for html in batch["html"].to_pylist()
            )
            labeller = cls.of_sample(htmls, composed_pages)
            model_bytes = pickle.dumps((labeller.encoder.own_columns, labeller.weights))
            yield pa.record_batch({"model": [model_bytes]})

        # Add an empty page so that the training task runs even if the crawl is empty.
        empty_page = pages.sparkSession.sql("SELECT '' AS html")
        sample_df = _sample_pages(pages, sample_pages, sample_bytes).union(empty_page)
        [(model_bytes,)] = (
            sample_df.repartition(1)
            .mapInArrow(train_partition, "model binary")
            .collect()
        )
        encoder_columns, weights = pickle.loads(model_bytes)
        return cls(BlockEncoder(encoder_columns), weights)

    @classmethod
    def of_sample(
        cls, htmls: Sequence[str], composed_pages: int, seed: int = 0
    ) -> BlockLabeller:
        blocks = (block for html in htmls for block in extract_blocks(html))
        texts = [block.text for block in blocks if not block.link_share]
        generator = SyntheticPageGenerator(texts or [_PLACEHOLDER_TEXT], seed)
        synthetic_examples = [generator.example() for _ in range(composed_pages)]
        return cls.train(
            [*filter(None, map(self_labelled, htmls)), *synthetic_examples]
        )

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add a ``text`` column with the main-content blocks in page order, one per line."""
        extracted = with_computed_columns(
            pack_rows(pages), self._on_column, "text string", "row.html"
        )
        return unpack_rows(extracted, "text")

    def main_texts(self, htmls: Sequence[str | None]) -> list[str]:
        pages = [PageFeatures.of(extract_blocks(html)) for html in htmls]
        lengths = np.array([len(page.texts) for page in pages])
        if not lengths.any():
            return [""] * len(pages)
        vectors = self.encoder.vectors(
            PageFeatures(*(list(chain(*values)) for values in zip(*pages)))
        )
        is_main = lstm.predict_proba(self.weights, vectors, lengths) >= 0.5
        return [
            "\n".join(compress(page.texts, mask))
            for page, mask in zip(pages, np.split(is_main, np.cumsum(lengths)))
        ]

    def _on_column(self, column: pa.Array) -> list[tuple[str]]:
        return [(text,) for text in self.main_texts(column.to_pylist())]


def _sample_pages(pages: DataFrame, max_pages: int, byte_budget: int) -> DataFrame:
    """Return a deterministic, hash-based sample of distinct pages."""
    hashed = pages.filter("html IS NOT NULL").select(
        "html", F.xxhash64("html").alias("draw")
    )
    sizes = (
        hashed.select("draw", F.octet_length("html"))
        .distinct()
        .orderBy("draw")
        .take(max_pages)
    )
    selected_hashes = []
    for page_hash, size in sizes:
        if byte_budget > 0:
            selected_hashes.append(page_hash)
        byte_budget -= size
    return hashed.filter(F.col("draw").isin(selected_hashes)).select("html").distinct()


def _label_blocks(texts: Sequence[str], main_lines: list[str]) -> np.ndarray:
    """Label the blocks matching ``main_lines`` 1, using the tightest match that ends earliest."""
    labels = np.zeros(len(texts), np.float32)
    num_matched = 0
    end = 0
    for end, text in enumerate(texts):
        num_matched += text == main_lines[num_matched]
        if num_matched == len(main_lines):
            break
    for i in range(end, -1, -1):
        if num_matched and texts[i] == main_lines[num_matched - 1]:
            labels[i], num_matched = 1, num_matched - 1
    return labels

"""Count byte-pair encoding (BPE) tokens per document.

No shuffle is needed: each worker holds the merge table and caches token counts per word. See
``byte_pairs`` for the merge logic and ``text_counters`` for the rules of each file format.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.llm.documents import (
    broadcast_with_code,
    pack_rows,
    text_or_empty,
    unpack_rows,
    with_computed_columns,
)
from viewledger.llm.text_counters import (
    WORD_PATTERN,
    HuggingFaceCounter,
    SentencePieceCounter,
    TiktokenCounter,
)

# Cap the tokenizer file size, since it is broadcast to every executor.
MAX_TOKENIZER_BYTES = 64 << 20


@dataclass(frozen=True)
class TokenCounter:
    """Count the tokens in each text using a BPE ``tokenizer`` file.

    Supports ``.json``, ``.model`` and ``.tiktoken`` files; the last has no pre-tokenization rule
    and uses ``word_pattern``. A bare file name is resolved against ``folder``, which defaults to
    the TOKENIZER_DIR environment variable. No BOS or EOS token is added. A special token inside a
    text counts as one token with a ``.json`` file and as plain text with the other formats.

    Null or empty texts have zero bytes and zero tokens. Long texts and words are not truncated.
    Rows are counted independently, so null ids and duplicate rows are allowed. Empty input produces
    empty output, and an input column with the same name as an output column is overwritten.
    """

    tokenizer: str
    folder: str | None = None
    limit: int = 2048
    word_pattern: str = WORD_PATTERN

    def count(self, docs: DataFrame) -> DataFrame:
        """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (token count exceeds ``limit``)."""
        broadcast_counter = broadcast_with_code(docs.sparkSession, self.counter())

        def count_bytes_and_tokens(texts: pa.Array) -> list[tuple[int, int]]:
            return [
                (len(text), broadcast_counter.value.count(text))
                for text in texts.to_pylist()
            ]

        text_col = text_or_empty("row.text").cast("binary")
        counts_df = with_computed_columns(
            pack_rows(docs),
            count_bytes_and_tokens,
            "n_bytes long, n_tokens long",
            text_col,
        )
        counts_df = counts_df.withColumn("over_limit", F.col("n_tokens") > self.limit)
        return unpack_rows(counts_df, "n_bytes", "n_tokens", "over_limit")

    def counter(self) -> HuggingFaceCounter | SentencePieceCounter | TiktokenCounter:
        path = Path(self.folder or os.environ.get("TOKENIZER_DIR", ""), self.tokenizer)
        if path.stat().st_size > MAX_TOKENIZER_BYTES:
            raise ValueError(f"{path} is too large for a tokenizer file")
        content = path.read_bytes()
        if path.suffix == ".tiktoken":
            return TiktokenCounter(content, self.word_pattern)
        return (
            SentencePieceCounter(content)
            if path.suffix == ".model"
            else HuggingFaceCounter(content)
        )

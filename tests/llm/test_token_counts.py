"""Compare token counts with the encoding lengths from the reference tokenizer libraries."""

import base64
import json
import os
import random
import subprocess
import sys
from collections.abc import Callable, Sized
from functools import cache, partial
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from tests.llm.corpora import (
    edge_case_rows,
    documents,
    sample_rows,
    sorted_rows,
    with_conflicting_columns,
)
from viewledger.llm import queries, text_counters
from viewledger.llm.documents import broadcast_with_code
from viewledger.llm.token_counts import TokenCounter

TOKENIZER_FILES = [
    "word_bpe_49k.json",
    "byte_bpe_50k.json",
    "byte_bpe_50k.tiktoken",
    "byte_bpe_multi_50k.tiktoken",
    "piece_bpe_32k.model",
]
# Fragments that tend to expose bugs in normalization, pre-tokenization and special token handling.
EDGE_CASE_FRAGMENTS = [
    *" \t\n\x0b\x1c\x85\xa0\u2028\u3000\u180e\0'sSΣİßǅ1²٣e\u0301\u1100\u1161😀.<|",
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "'ll", "the", "aaaa", "  "),
    *("<s>", "</s>", "<unk>", "<0x41>", "▁", " " * 17),
]


def tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def encoder(
    name: str, pattern: str = text_counters.WORD_PATTERN
) -> Callable[[str], Sized]:
    path = tokenizer_path(name)
    if path.suffix == ".model":
        return SentencePieceProcessor(model_file=str(path)).encode
    if path.suffix == ".json":
        return partial(Tokenizer.from_file(str(path)).encode, add_special_tokens=False)
    lines = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@cache
def counter(name: str):
    return TokenCounter(name).counter()


def expected(rows, name: str = TOKENIZER_FILES[0], limit: int = 2048) -> list[tuple]:
    texts = [text or "" for _, text in rows]
    counts = map(len, map(encoder(name), texts))
    return sorted_rows(
        (doc_id, len(text.encode()), count, count > limit)
        for (doc_id, _), text, count in zip(rows, texts, counts)
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4), max_size=12
    ).map("".join)
)
def test_count_matches_reference_for_arbitrary_text(name, text):
    assert counter(name).count(text.encode()) == len(encoder(name)(text))


@pytest.mark.parametrize("name", TOKENIZER_FILES[1:])
def test_each_tokenizer_format_matches_reference_on_sample_corpus(test_data, name):
    for (text,) in sample_rows(test_data, "documents", "text"):
        assert counter(name).count(text.encode()) == len(encoder(name)(text))


def test_tiktoken_file_uses_custom_word_pattern():
    pattern = r"(\p{N}{1,2})|\P{N}+"
    text = "in 2000000 years"
    count = (
        TokenCounter(TOKENIZER_FILES[2], word_pattern=pattern)
        .counter()
        .count(text.encode())
    )
    assert (
        count
        == len(encoder(TOKENIZER_FILES[2], pattern)(text))
        != len(encoder(TOKENIZER_FILES[2])(text))
    )


def test_token_counts_match_reference_on_sample_corpus(spark, test_data):
    result_df = queries.token_counts(spark, str(test_data / "sf0.01"))
    assert result_df.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    assert sorted_rows(result_df) == expected(
        sample_rows(test_data, "documents", "doc_id", "text")
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_handles_edge_case_rows_and_very_long_word(spark, name):
    rows = [
        *edge_case_rows(),
        (20, "".join(random.Random(0).choices("etaoin", k=200_000))),
    ]
    counts_df = TokenCounter(name, limit=100).count(
        with_conflicting_columns(documents(spark, rows))
    )
    assert sorted_rows(counts_df.select("row", "result").distinct()) == [
        ("mine", "mine")
    ]
    result_df = counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit")
    assert sorted_rows(result_df) == expected(rows, name, 100)


def test_limit_is_inclusive_and_output_columns_overwrite_inputs(spark):
    docs_df = documents(
        spark, [(1, "a b", "mine"), (2, "a b c", "mine")], "n_tokens string"
    )
    counts_df = TokenCounter(TOKENIZER_FILES[0], limit=2).count(docs_df)
    assert sorted_rows(counts_df) == [(1, "a b", 3, 2, False), (2, "a b c", 5, 3, True)]
    assert TokenCounter(TOKENIZER_FILES[0]).count(docs_df.limit(0)).count() == 0


@pytest.mark.parametrize("name", TOKENIZER_FILES[::2])
def test_broadcast_counter_works_without_viewledger_installed(spark, name):
    broadcast = broadcast_with_code(spark, TokenCounter(name).counter())
    script = "import pickle, sys; sys.modules['viewledger'] = None"
    script += "; print(pickle.load(open(sys.argv[1], 'rb')).count(b'a b c'))"
    assert subprocess.check_output(
        [sys.executable, "-c", script, broadcast._path]
    ).split() == [b"3"]


def test_word_cache_eviction_does_not_change_counts(monkeypatch):
    monkeypatch.setattr(text_counters, "REMEMBERED_WORDS", 2)
    text = "one two three two unbelievable one three unbelievable"
    assert (
        TokenCounter(TOKENIZER_FILES[0]).counter().count(text.encode())
        == expected([(1, text)])[0][2]
    )


def test_rejects_tokenizer_with_bpe_dropout(tmp_path):
    tokenizer_config = json.loads(tokenizer_path(TOKENIZER_FILES[1]).read_text())
    tokenizer_config["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="dropout"):
        TokenCounter("random.json", str(tmp_path)).counter()


# Synthetic files: a single-token rank file, a unigram model, and a BPE model with a user-defined piece.
@pytest.mark.parametrize(
    ("name", "content", "reason"),
    [
        ("few.tiktoken", b"YQ== 0\n", "every single byte"),
        ("unigram.model", bytes.fromhex("1205 1801 980201"), "Only BPE"),
        (
            "own.model",
            bytes.fromhex("0a05 0a0161 1804 1205 1802 980201"),
            "user-defined",
        ),
    ],
)
def test_rejects_unsupported_tokenizer_files(tmp_path, name, content, reason):
    (tmp_path / name).write_bytes(content)
    with pytest.raises(ValueError, match=reason):
        TokenCounter(name, str(tmp_path)).counter()

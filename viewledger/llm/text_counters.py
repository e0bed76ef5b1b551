"""Per-text token counters for three tokenizer file formats.

Each format defines its own normalization, pre-tokenization and initial symbols for a word; the BPE
merge logic is shared. A counter builds its tables lazily on the worker and only then imports the
package for its format, so the other two packages do not need to be installed.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Callable, Iterator
from functools import cached_property

from viewledger.llm.byte_pairs import NO_SYMBOL, MergeTable

# Per-worker cache limits: number of entries and word length. Uncached counts are recomputed.
REMEMBERED_WORDS = 600_000
MAX_CACHED_LENGTH = 64

# Standard pre-tokenization pattern for byte-level vocabularies.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Model options for which the token count is not simply symbols minus merges.
_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
# Options that make a special token match more or less than its literal text.
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

# Field numbers and enum values in the SentencePiece model protobuf.
_PIECE, _TRAINER = 1, 2
_PIECE_TYPE = 3
_MODEL_TYPE = 3
_BYTE_FALLBACK = 35
_BPE, _USER_DEFINED, _UNUSED = 2, 4, 5

_BEFORE_SPACE = re.compile(r"(?<=\S)(?= )")
_BEFORE_SPACE_MARK = re.compile("(?<=[^▁])(?=▁)")


class HuggingFaceCounter:
    """Token counter for byte-level BPE ``tokenizers`` files. A special token counts as one."""

    def __init__(self, content: bytes):
        self._definition = content.decode()
        _validate_bpe_settings(json.loads(self._definition))

    @cached_property
    def count(self) -> Callable[[bytes], int]:
        """Return a function that counts the tokens in UTF-8 encoded text."""
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        settings = json.loads(self._definition)
        tokenizer = Tokenizer.from_str(self._definition)
        normalize = (
            tokenizer.normalizer.normalize_str
            if tokenizer.normalizer is not None
            else str
        )
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        special_tokens = sorted(
            (t["content"] for t in settings["added_tokens"]), key=len, reverse=True
        )
        split_on_special_tokens = re.compile(
            "|".join(map(re.escape, special_tokens)) or "(?!)"
        ).split
        word_counts = _BoundedCache(
            _build_bpe_counter(settings["model"], ByteLevel.alphabet())
        )

        def count_chunk(chunk: str) -> int:
            parts = split_on_special_tokens(chunk)
            total = len(parts) - 1
            for part in parts:
                for word, _ in pre_tokenize(normalize(part)):
                    total += word_counts[word]
            return total

        # Words never cross the start of a whitespace run, so chunks can be counted independently.
        if pre_tokenize(normalize(" \n")):
            chunk_counts = _BoundedCache(count_chunk)
            return lambda text: sum(
                map(chunk_counts.__getitem__, _BEFORE_SPACE.split(text.decode()))
            )
        stripped_counts = _BoundedCache(lambda chunk: count_chunk(chunk.decode()))
        return lambda text: sum(map(stripped_counts.__getitem__, text.split()))


class TiktokenCounter:
    """Token counter for ``.tiktoken`` rank files, which define no special tokens."""

    def __init__(self, content: bytes, pattern: str = WORD_PATTERN):
        lines = (line.split() for line in content.splitlines() if line)
        self._ranks = {base64.b64decode(piece): int(rank) for piece, rank in lines}
        self._pattern = pattern
        if any(bytes([byte]) not in self._ranks for byte in range(256)):
            raise ValueError(
                "Only rank files that hold every single byte can be counted"
            )

    @cached_property
    def count(self) -> Callable[[bytes], int]:
        """Return a function that counts the tokens in UTF-8 encoded text."""
        import regex

        ranks = self._ranks
        pre_tokenize = regex.compile(self._pattern).finditer
        merge_table = MergeTable.of_pieces(ranks, ranks)
        byte_ranks = [ranks[bytes([b])] for b in range(256)]

        def count_word(word: str) -> int:
            encoded = word.encode()
            return (
                1
                if encoded in ranks
                else merge_table.count(map(byte_ranks.__getitem__, encoded))
            )

        word_counts = _BoundedCache(count_word)
        return lambda text: sum(
            word_counts[match[0]] for match in pre_tokenize(text.decode())
        )


class SentencePieceCounter:
    """Token counter for SentencePiece BPE with byte fallback. Special tokens are plain text."""

    def __init__(self, content: bytes):
        self._model = content
        _validate_sentencepiece_model(content)

    @cached_property
    def count(self) -> Callable[[bytes], int]:
        """Return a function that counts the tokens in UTF-8 encoded text."""
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=self._model)
        vocab = {
            processor.id_to_piece(piece_id): piece_id
            for piece_id in range(len(processor))
            if not (
                processor.is_control(piece_id)
                or processor.is_unknown(piece_id)
                or processor.is_byte(piece_id)
            )
        }
        scores = {
            piece: processor.get_score(piece_id) for piece, piece_id in vocab.items()
        }
        ranks = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        merge_table = MergeTable.of_pieces(
            vocab, {p: ranks[score] for p, score in scores.items()}
        )

        def encode_chars(word: str) -> Iterator[int]:
            for char in word:
                if char in vocab:
                    yield vocab[char]
                else:
                    yield from [NO_SYMBOL] * len(char.encode())

        if not set("".join(vocab)) <= vocab.keys():
            raise ValueError(
                "Only models in which every piece's letters are pieces can be counted"
            )
        has_multiword_pieces = any(map(_BEFORE_SPACE_MARK.search, vocab))
        pre_tokenize = (
            (lambda text: [text]) if has_multiword_pieces else _BEFORE_SPACE_MARK.split
        )
        word_counts = _BoundedCache(lambda word: merge_table.count(encode_chars(word)))
        return lambda text: sum(
            map(
                word_counts.__getitem__,
                pre_tokenize(processor.normalize(text.decode())),
            )
        )


class _BoundedCache(dict):
    """Memoize a function for short keys, clearing the entire cache when it is full."""

    def __init__(self, function: Callable):
        super().__init__()
        self._function = function

    def __missing__(self, key: str | bytes) -> int:
        result = self._function(key)
        if len(key) <= MAX_CACHED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[key] = result
        return result


def _build_bpe_counter(model: dict, alphabet: list[str]) -> Callable[[str], int]:
    """Build a token counter from the model's merges, for words given as one character per byte."""
    vocab = model["vocab"]
    suffix = model.get("end_of_word_suffix") or ""
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merge_table = MergeTable(
        (rank, vocab[left], vocab[right], vocab[left + right])
        for rank, (left, right) in enumerate(pairs)
    )
    byte_ids = {byte: vocab[byte] for byte in alphabet}
    end_of_word_ids = {byte: vocab[byte + suffix] for byte in alphabet}
    return lambda word: merge_table.count(
        [*map(byte_ids.__getitem__, word[:-1]), end_of_word_ids[word[-1]]]
    )


def _validate_bpe_settings(settings: dict) -> None:
    model = settings["model"]
    pre_tokenizer = settings.get("pre_tokenizer") or {}
    last_pre_tokenizer = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    if model.get("type") != "BPE" or last_pre_tokenizer.get("type") != "ByteLevel":
        raise ValueError("Only byte-level BPE tokenizers can be counted")
    unsupported = {name for name in _UNSUPPORTED_MODEL_OPTIONS if model.get(name)}
    unsupported |= {
        n
        for n in _UNSUPPORTED_TOKEN_OPTIONS
        for t in settings["added_tokens"]
        if t.get(n)
    }
    if last_pre_tokenizer.get("add_prefix_space"):
        unsupported.add("add_prefix_space")
    if unsupported:
        raise ValueError(
            f"Tokenizers with {', '.join(sorted(unsupported))} cannot be counted"
        )


def _validate_sentencepiece_model(model: bytes) -> None:
    submessages = [
        (n, dict(_fields(payload)))
        for n, payload in _fields(model)
        if n in (_PIECE, _TRAINER)
    ]
    trainer_spec = dict(submessages).get(_TRAINER, {})
    if trainer_spec.get(_MODEL_TYPE) != _BPE or not trainer_spec.get(_BYTE_FALLBACK):
        raise ValueError("Only BPE models with byte fallback can be counted")
    if any(
        n == _PIECE and fields.get(_PIECE_TYPE) in (_USER_DEFINED, _UNUSED)
        for n, fields in submessages
    ):
        raise ValueError("Models with user-defined or unused pieces cannot be counted")


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield protobuf (field number, value) pairs, as SentencePiece does not expose its settings."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield field_number, value


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    end = next(pos for pos in range(start, len(message)) if message[pos] < 0x80) + 1
    return sum((byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:end])), end

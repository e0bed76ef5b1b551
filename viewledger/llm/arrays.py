"""Vectorized NumPy helpers for tokenizing and hashing text batches without per-word loops."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes at once. Its intermediate arrays are about 20x this size.
CHUNK_BYTES = 1 << 20

# Lookup tables marking which byte values can be part of a word.
NON_WHITESPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

# SplitMix64 constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Spans(NamedTuple):
    """Ordered byte ranges in a batch. ``owner`` is the index of the text containing each range."""

    owner: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> Spans:
        return Spans(self.owner[indexer], self.starts[indexer], self.ends[indexer])

    def run_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` consecutive spans within one text."""
        count = max(len(self.owner) - width + 1, 0)
        return np.flatnonzero(self.owner[:count] == self.owner[width - 1 :])

    def runs(self, mask: np.ndarray) -> Spans:
        """Merge each run of consecutive spans selected by ``mask`` within a text into one span."""
        is_run_start = run_start_mask(mask) | run_start_mask(self.owner)
        is_first = mask & is_run_start
        is_last = mask & np.roll(is_run_start, -1)
        return Spans(self.owner[is_first], self.starts[is_first], self.ends[is_last])


class TextBuffer:
    """Space-padded byte strings in one contiguous buffer. Offsets are relative to its start."""

    def __init__(self, texts: Sequence[bytes]):
        self.texts = texts
        self.raw = b" ".join([b"", *texts, b" " * 8])
        self.data = np.frombuffer(self.raw, np.uint8)
        # Overlapping uint64 view of the eight bytes starting at each offset.
        self.eights = np.ndarray(len(self.raw) - 7, "<u8", self.raw, strides=(1,))
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.ends = np.cumsum(sizes + 1)
        self.starts = self.ends - sizes

    @classmethod
    def of(cls, column: pa.Array, lower: bool = False) -> TextBuffer:
        """Load a column as UTF-8 bytes, treating nulls as empty. ``lower`` affects ASCII only."""
        texts = column.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return cls([text.lower() for text in texts] if lower else texts)

    def __len__(self) -> int:
        return len(self.texts)

    def whole(self) -> Spans:
        return Spans(np.arange(len(self)), self.starts, self.ends)

    def owners(self, offsets: np.ndarray) -> np.ndarray:
        """Map ascending offsets to the index of the text each falls in or directly follows."""
        bounds = np.searchsorted(offsets, self.ends, "right")
        return np.repeat(np.arange(len(self)), np.diff(bounds, prepend=0))

    def words(self, word_byte_table: bytes = NON_WHITESPACE) -> Spans:
        is_word_byte = np.frombuffer(self.raw.translate(word_byte_table), np.bool_)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = boundaries[::2] + 1
        ends = boundaries[1::2] + 1
        return Spans(self.owners(starts), starts, ends)

    def word_strings(
        self, word_byte_table: bytes = NON_WHITESPACE
    ) -> tuple[np.ndarray, pa.Array]:
        """Return the text index and the bytes of each word."""
        text_indices, starts, ends = self.words(word_byte_table)
        word_buffer = self.raw.translate(
            None, bytes(b for b in range(256) if not word_byte_table[b])
        )
        return text_indices, split_buffer(word_buffer, ends - starts)

    def slices(self, spans: Spans) -> pa.Array:
        return byte_slices(self.raw, spans.starts, spans.ends)

    def hashes(self, spans: Spans) -> np.ndarray:
        """Return a 64-bit hash of each span's bytes."""
        _, starts, ends = spans
        sizes = ends - starts
        span_hashes = (
            mix64(self._leading(starts, sizes))
            + sizes.astype(np.uint64) * GOLDEN_RATIO_64
        )
        long_spans = np.flatnonzero(sizes > 8)
        extra_blocks = (sizes[long_spans] - 1) // 8
        span_idx, block_idx = enumerate_counts(extra_blocks)
        offsets = starts[long_spans][span_idx] + 8 * (block_idx + 1)
        blocks = self._leading(offsets, ends[long_spans][span_idx] - offsets)
        blocks += (block_idx + 1).astype(np.uint64) * GOLDEN_RATIO_64
        span_hashes[long_spans] += np.add.reduceat(
            mix64(blocks), np.cumsum(extra_blocks) - extra_blocks
        )
        return span_hashes

    def common_prefixes(self, left: Spans, right: Spans) -> np.ndarray:
        """Return the longest common prefix length, in bytes, of each left/right span pair."""
        max_lengths = np.minimum(left.ends - left.starts, right.ends - right.starts)
        prefix_lengths = np.zeros(len(max_lengths), np.int64)
        for step, blocks in ((8, self.eights), (1, self.data)):
            active = np.flatnonzero(prefix_lengths + step <= max_lengths)
            while len(active):
                offsets = prefix_lengths[active]
                active = active[
                    blocks[left.starts[active] + offsets]
                    == blocks[right.starts[active] + offsets]
                ]
                prefix_lengths[active] += step
                active = active[prefix_lengths[active] + step <= max_lengths[active]]
        return prefix_lengths

    def _leading(self, offsets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return self.eights[offsets] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers with full avalanche."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def ngram_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every n-gram of ``width`` words, including those that cross text boundaries."""
    count = max(len(word_hashes) - width + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for offset in range(width):
        hashes *= GOLDEN_RATIO_64
        hashes += word_hashes[offset : offset + count]
    return mix64(hashes)


def enumerate_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs (i, j) with 0 <= j < counts[i], as two arrays."""
    counts = np.maximum(counts, 0)
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.append(starts[:1], starts[gaps + 1]), np.append(ends[gaps], ends[-1:])


def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), np.bool_)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def byte_slices(raw: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.array(
        [raw[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )


def split_buffer(raw: bytes, sizes: np.ndarray) -> pa.Array:
    """Split a buffer into byte strings of the given sizes without copying it."""
    buffers = map(pa.py_buffer, (np.append(0, np.cumsum(sizes)).astype(np.int32), raw))
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, *buffers])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and each that differs from its predecessor."""
    mask = np.ones(len(values), np.bool_)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def factorize(values: pa.Array) -> np.ndarray:
    """Encode values as integer codes, assigned in order of first appearance."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``key`` to about ``target_bytes``, never splitting a key's rows."""
    pending, pending_bytes = [], 0
    for batch in filter(len, batches):
        last_key_start = batch[key].index(batch[key][-1]).as_py()
        pending_bytes += batch.nbytes
        if pending_bytes >= target_bytes and (
            last_key_start or pending and pending[-1][key][-1] != batch[key][0]
        ):
            yield pa.concat_batches([*pending, batch[:last_key_start]])
            batch = batch[last_key_start:]
            pending, pending_bytes = [], batch.nbytes
        pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)


def chunk_slices(texts: pa.Array) -> list[slice]:
    """Return row slices holding about ``CHUNK_BYTES`` each. A single text is never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = np.unique((np.cumsum(sizes) - sizes) // CHUNK_BYTES, return_index=True)[
        1
    ].tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(texts)])]


def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``CHUNK_BYTES`` in their ``text`` column."""
    for batch in batches:
        for row_slice in chunk_slices(batch["text"]):
            yield batch[row_slice]

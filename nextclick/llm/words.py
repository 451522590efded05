"""Vectorized word operations on batches of texts, using NumPy to avoid per-word Python loops."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def byte_class(pattern: bytes) -> np.ndarray:
    """Build a boolean lookup table of which of the 256 byte values match ``pattern``."""
    return np.array([bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256)])


# Byte classes that define word characters. Both include all non-ASCII characters.
NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class WordSpans:
    """UTF-8 byte offsets of the words in a batch of texts.

    Attributes:
        data: Concatenated bytes of all texts.
        text_bounds: Text ``t`` is ``data[text_bounds[t]:text_bounds[t + 1]]``.
        starts: Start offset of each word, in ascending order.
        ends: Exclusive end offset of each word.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @cached_property
    def bounds(self) -> np.ndarray:
        """Word index offsets: text ``t`` contains words ``bounds[t]:bounds[t + 1]``."""
        return np.searchsorted(self.starts, self.text_bounds)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of the text that contains each word."""
        return counts_to_parent_indices(self.counts)

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning the indices and the dictionary."""
        encoded = slice_bytes(self.data, self.starts, self.ends).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        mask = _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        head = uint64_windows[self.starts] & mask
        tail = uint64_windows[np.maximum(self.ends - 8, self.starts)] & mask
        hashes = mix_hash64(
            mix_hash64(head) + tail + lengths.astype(np.uint64) * _GOLDEN_RATIO
        )
        # Head, tail and length only identify words up to 16 bytes, so hash longer words in full.
        long_indices = np.flatnonzero(lengths > 16)
        view = memoryview(self.data)
        spans = zip(self.starts[long_indices], self.ends[long_indices])
        hashes[long_indices] = np.fromiter(
            (xxhash.xxh3_64_intdigest(view[start:end]) for start, end in spans), "u8"
        )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and hash of each n-gram of ``width`` words within a text."""
        window_starts = ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))
        return window_starts, rolling_hashes(self.hashes(), width)[window_starts]

    def character_spans(
        self, row: int, spans: list[tuple[int, int]]
    ) -> list[tuple[int, int]]:
        """Convert half-open word spans in one text to half-open character spans."""
        text_start = self.text_bounds[row]
        first_word = self.bounds[row]
        char_offsets = counts_to_offsets(
            is_utf8_start_byte(self.data[text_start : self.text_bounds[row + 1]])
        )
        return [
            (
                int(char_offsets[self.starts[first_word + start] - text_start]),
                int(char_offsets[self.ends[first_word + end - 1] - text_start]),
            )
            for start, end in spans
        ]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of an array of non-null texts."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def slice_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Return the slices ``data[start:end]`` as an Arrow binary array. The slices may overlap."""
    offsets = np.zeros(2 * len(starts) + 1, np.int64)
    offsets[1::2], offsets[2::2] = starts, ends
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    # Even-indexed entries span from one slice's end to the next slice's start and are never read.
    gaps_and_slices = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    )
    return gaps_and_slices.take(np.arange(1, len(offsets) - 1, 2))


def split_words(texts: pa.Array, word_bytes: np.ndarray = NON_SPACE) -> WordSpans:
    """Split each text into words, defined as maximal runs of ``word_bytes``."""
    data, text_bounds = text_bytes(texts)
    in_word = np.frombuffer(data.tobytes().translate(word_bytes.tobytes()), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    return WordSpans(
        data, text_bounds, starts, np.flatnonzero(in_word & ~continues_word[1:]) + 1
    )


def lower_words(texts: pa.Array, word_bytes: np.ndarray = NON_SPACE) -> WordSpans:
    """Lowercase ASCII letters and apply :func:`split_words`. Byte offsets are preserved."""
    return split_words(pc.ascii_lower(texts), word_bytes)


def is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the UTF-8 bytes that start a code point."""
    return data & 0xC0 != 0x80


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values using the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of ``width`` values starting at each position, zero-padding past the end."""
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    combined = np.zeros(len(hashes), np.uint64)
    for shift in range(width):
        combined *= _GOLDEN_RATIO
        combined += padded[shift : shift + len(hashes)]
    return mix_hash64(combined)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``counts`` with a leading 0."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return each index ``i`` repeated ``counts[i]`` times."""
    return np.repeat(np.arange(len(counts)), counts)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers beginning at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def build_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Split ``values`` into Arrow lists of the given lengths."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and lengths of numeric lists, treating null lists as empty."""
    counts = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(), counts


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged

"""Compute the signals used by the quality rules for a chunk of texts."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from nextclick.llm.vocabularies import Vocabulary
from nextclick.llm.words import (
    WordSpans,
    counts_to_offsets,
    ranges,
    mix_hash64,
    split_words,
)

REPEAT_WINDOW_WORDS = 8

# Characters that are common in markup and spam, but rare in prose.
SYMBOLS = b"#*$%&|<>"

# Maps the first code point of each Unicode range to the script of its letters.
SCRIPT_STARTS = {
    0x0041: "latin",
    0x0370: "greek",
    0x0400: "cyrillic",
    0x0530: "armenian",
    0x0590: "hebrew",
    0x0600: "arabic",
    0x0900: "indic",
    0x0E00: "southeast_asian",
    0x10A0: "georgian",
    0x1100: "other",
    0x1E00: "latin",
    0x1F00: "greek",
    0x2000: "other",
    0x3040: "kana",
    0x3100: "han",
    0xA000: "other",
    0xAC00: "hangul",
    0xD800: "other",
}


def detect_main_scripts(texts: pa.Array) -> pa.Array:
    """Return the dominant script of each text by character count."""
    has_non_latin = pc.match_substring_regex(texts, r"[^\x00-\x{036F}]")
    scripts = pa.array(
        map(_detect_main_script, texts.filter(has_non_latin).to_pylist()), pa.string()
    )
    return pc.replace_with_mask(pa.repeat("latin", len(texts)), has_non_latin, scripts)


def surface_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    """Count words, word characters, symbols and repetitions per text. No vocabulary is required."""
    words = split_words(texts)
    word_bytes = np.diff(counts_to_offsets(words.ends - words.starts)[words.bounds])
    n_spaces = np.diff(words.text_bounds) - word_bytes
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return {
        "n_words": words.counts,
        "word_chars": pc.utf8_length(texts).to_numpy() - n_spaces,
        "n_symbols": np.array(
            [len(text) - len(text.translate(None, SYMBOLS)) for text in encoded]
        ),
        "n_dup_lines": np.array([_count_duplicate_lines(text) for text in encoded]),
        "n_repeat_words": _count_repeated_words(words),
    }


def token_signals(texts: pa.Array, vocabulary: Vocabulary) -> dict[str, np.ndarray]:
    """Return each text's token count, byte-fallback token count and token entropy in bits."""
    pre_tokens = vocabulary.pre_tokens(texts)
    codes, distinct_pre_tokens = pre_tokens.encode()
    encodings = vocabulary.encode(distinct_pre_tokens)
    lengths = np.fromiter(map(len, encodings), np.int64)
    flat_ids = np.fromiter(chain.from_iterable(encodings), np.int32)

    row_token_keys = np.repeat(pre_tokens.rows << 32, lengths[codes])
    row_token_keys |= flat_ids[
        ranges(counts_to_offsets(lengths)[codes], lengths[codes])
    ]
    row_token_keys, counts = np.unique(row_token_keys, return_counts=True)
    rows = row_token_keys >> 32
    token_ids = row_token_keys & 0xFFFFFFFF
    n_tokens = np.bincount(rows, counts, len(texts))
    n_fallback = np.bincount(
        rows, counts * vocabulary.is_fallback[token_ids], len(texts)
    )
    probabilities = counts / n_tokens[rows]
    return {
        "n_tokens": n_tokens.astype(np.int64),
        "n_fallback": n_fallback.astype(np.int64),
        "token_entropy": np.bincount(
            rows, probabilities * np.log2(1 / probabilities), len(texts)
        ),
    }


def _detect_main_script(text: str) -> str:
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    range_indices = np.searchsorted(list(SCRIPT_STARTS), code_points, "right")
    return list(SCRIPT_STARTS.values())[
        np.bincount(range_indices, minlength=2)[1:].argmax()
    ]


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: WordSpans) -> np.ndarray:
    """Count the words in each text covered by an n-gram that occurs more than once in that text."""
    window_starts, hashes = words.windows(REPEAT_WINDOW_WORDS)
    row_salts = mix_hash64(np.arange(len(words.counts), dtype=np.uint64))
    repeat_starts = window_starts[
        pd.Index(hashes + row_salts[words.rows[window_starts]]).duplicated(keep=False)
    ]
    distance_to_next = np.diff(repeat_starts, append=len(words.starts))
    n_covered = np.minimum(distance_to_next, REPEAT_WINDOW_WORDS)
    return np.bincount(words.rows[repeat_starts], n_covered, len(words.counts)).astype(
        np.int64
    )

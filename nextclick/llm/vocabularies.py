"""Wrappers for public tokenizers that separate pre-tokenization from subword encoding.

No piece crosses a pre-token boundary, so a text's pieces are those of its pre-tokens, and each
distinct pre-token needs to be encoded only once. The vocabulary file is read on the driver and
broadcast, so it need not exist on the executors.
"""

from __future__ import annotations

import os
import re
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from nextclick.llm.words import WordSpans, counts_to_offsets, text_bytes

DEFAULT_VOCABULARY = "piece_bpe_32k.model"

# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "▁"


class SentencePieceVocabulary:
    """A ``.model`` vocabulary. A pre-token is a newline or a word with its leading spaces."""

    def __init__(self, content: bytes) -> None:
        self.model = SentencePieceProcessor(model_proto=content)
        self.pieces = self.model.id_to_piece(list(range(self.model.vocab_size())))
        self.is_fallback = np.array(self.model.is_byte(list(range(len(self.pieces)))))

    @cached_property
    def _is_separable(self) -> bool:
        probe = " ﬁ  Ａ\tA\n "
        preserves_text = self.model.normalize(probe) == f" {probe}".replace(
            " ", SPACE_MARK
        )
        crosses_boundary = re.compile(f"[^{SPACE_MARK}]{SPACE_MARK}|\n").search
        return (
            preserves_text
            and self.is_fallback.any()
            and not any(map(crosses_boundary, self.pieces))
        )

    def pre_tokens(self, texts: pa.Array) -> WordSpans:
        """Split texts into pre-tokens at boundaries that no piece crosses."""
        if not self._is_separable:
            raise ValueError(
                "The model must keep text as it is, and split at spaces and lines."
            )
        normalized = pc.replace_substring(texts, SPACE_MARK, " ")
        prefixed = pc.binary_replace_slice(normalized, 0, 0, " ")
        data, text_bounds = text_bytes(pc.if_else(pc.equal(texts, ""), texts, prefixed))
        is_space = data == ord(" ")
        is_newline = data == ord("\n")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            (is_space[1:] & ~is_space[:-1]) | is_newline[1:] | is_newline[:-1]
        )
        is_boundary[text_bounds] = True
        offsets = np.flatnonzero(is_boundary)
        return WordSpans(data, text_bounds, offsets[:-1], offsets[1:])

    def encode(self, pre_tokens: pa.Array) -> list[list[int]]:
        """Return the piece ids of each pre-token."""
        # The model prepends a space to every input. A newline keeps it separate from the pre-token.
        prefix_length = len(self.model.encode("\n"))
        texts = [b"\n" + token for token in pre_tokens.to_numpy(zero_copy_only=False)]
        return [ids[prefix_length:] for ids in self.model.encode(texts, num_threads=1)]


class JsonVocabulary:
    """A Hugging Face tokenizers ``.json`` vocabulary, which defines its own pre-tokenizer."""

    def __init__(self, content: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(content)
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        self._added = {
            token.content: token_id for token_id, token in added_tokens.items()
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._at_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    @cached_property
    def is_fallback(self) -> np.ndarray:
        """Boolean mask of the pieces that contain an incomplete UTF-8 character."""
        single_id_sequences = [
            [token_id] for token_id in range(self._tokenizer.get_vocab_size())
        ]
        return np.array(
            ["�" in self._tokenizer.decode(ids) for ids in single_id_sequences]
        )

    def pre_tokens(self, texts: pa.Array) -> WordSpans:
        """Apply the tokenizer's normalizer and pre-tokenizer. Each added token is one pre-token."""
        token_lists = [self._split(text) for text in texts.to_pylist()]
        flat_tokens = pa.array(
            [token for tokens in token_lists for token in tokens], pa.large_string()
        )
        data, offsets = text_bytes(flat_tokens)
        text_bounds = offsets[
            counts_to_offsets(np.array([len(tokens) for tokens in token_lists]))
        ]
        return WordSpans(data, text_bounds, offsets[:-1], offsets[1:])

    def encode(self, pre_tokens: pa.Array) -> list[list[int]]:
        """Return the piece ids of each pre-token."""
        tokenize = self._tokenizer.model.tokenize
        added_ids = self._added
        return [
            (
                [added_ids[token]]
                if token in added_ids
                else [piece.id for piece in tokenize(token)]
            )
            for token in pre_tokens.cast(pa.large_string()).to_pylist()
        ]

    def _split(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        tokens = []
        for part in self._at_added.split(text):
            if part in self._added:
                tokens.append(part)
                continue
            part = normalizer.normalize_str(part) if normalizer else part
            tokens += (
                [token for token, _ in pre_tokenizer.pre_tokenize_str(part)]
                if pre_tokenizer
                else [part]
            )
        return [token for token in tokens if token]


Vocabulary = SentencePieceVocabulary | JsonVocabulary

_VOCABULARY_TYPES = {".model": SentencePieceVocabulary, ".json": JsonVocabulary}


def resolve_vocabulary_path(path: str | None) -> Path:
    """Return ``path``, falling back to the default vocabulary in ``TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Give the path of a vocabulary file, or set TOKENIZER_DIR.")
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    if file.suffix not in _VOCABULARY_TYPES:
        raise ValueError(
            f"A vocabulary file ends in {' or '.join(_VOCABULARY_TYPES)}: {file}"
        )
    return file


class BroadcastVocabulary:
    """A vocabulary file that is broadcast, and parsed once per worker."""

    def __init__(self, spark: SparkSession, path: str | None) -> None:
        file = resolve_vocabulary_path(path)
        self._suffix = file.suffix
        self._content = spark.sparkContext.broadcast(file.read_bytes())

    def get(self) -> Vocabulary:
        """Return the parsed vocabulary."""
        return _parse_vocabulary(self._suffix, self._content.value)


@lru_cache(maxsize=2)
def _parse_vocabulary(suffix: str, content: bytes) -> Vocabulary:
    return _VOCABULARY_TYPES[suffix](content)

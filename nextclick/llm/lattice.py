"""Forward-backward algorithm over the subword segmentation lattices of words, in log space."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from nextclick.llm.vocabularies import SPACE_MARK, SentencePieceVocabulary
from nextclick.llm.words import counts_to_parent_indices, text_bytes

# Sentinel piece IDs: a missing edge, and a zero-cost edge that pads a short chunk.
_NO_PIECE, _PADDING = -1, -2
_RESERVED_PIECE_WEIGHTS = (0.0, -np.inf)

# Longer chunks are padded to a power of two so that many can be processed in one batch.
_MAX_UNPADDED_LENGTH = 32


class PieceLattice:
    """A byte trie of vocabulary pieces that finds all matching pieces at each position in a word.

    Each word is prefixed with a space. Every single byte is a piece, so every word has at least one
    segmentation. Methods take ``weights``: a natural log probability per piece, followed by one for
    end of text. ``prior`` holds the probabilities derived from the vocabulary's own scores.
    """

    def __init__(self, vocabulary: SentencePieceVocabulary) -> None:
        scores = _piece_scores(vocabulary)
        self.pieces = list(scores)
        self.prior = _scores_to_probabilities(
            np.array([*scores.values(), np.median(list(scores.values()))])
        )
        children: dict[int, int] = {}
        terminal_nodes = []
        for piece in self.pieces:
            node = 0
            for byte in piece:
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            terminal_nodes.append(node)
        self._branches = pd.Index(list(children))
        self._piece_at = np.full(len(children) + 1, _NO_PIECE, np.int32)
        self._piece_at[terminal_nodes] = np.arange(len(self.pieces))
        self._in_a_piece = np.zeros((256, 256), bool)
        for piece in self.pieces:
            self._in_a_piece[list(piece[:-1]), list(piece[1:])] = True

    def log_marginals(self, words: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Return each word's log probability, marginalised over all its segmentations."""
        weights = np.append(weights, _RESERVED_PIECE_WEIGHTS)
        result = np.zeros(len(words))
        for word_indices, edges in self._lattices(words):
            np.add.at(result, word_indices, _forward_log_probs(edges, weights)[-1])
        return result

    def expected_uses(
        self, words: pa.Array, counts: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, given the word frequencies in ``counts``."""
        expected_counts = np.zeros(len(weights))
        weights = np.append(weights, _RESERVED_PIECE_WEIGHTS)
        for word_indices, edges in self._lattices(words):
            alpha = _forward_log_probs(edges, weights)
            beta = _backward_log_probs(edges, weights)
            for length, layer in enumerate(edges, 1):
                start, chunk = np.nonzero(layer >= 0)
                piece = layer[start, chunk]
                edge_log_probs = (
                    alpha[start, chunk] + weights[piece] + beta[start + length, chunk]
                )
                edge_counts = (
                    np.exp(edge_log_probs - alpha[-1, chunk])
                    * counts[word_indices][chunk]
                )
                expected_counts += np.bincount(piece, edge_counts, len(expected_counts))
        return expected_counts

    def _lattices(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``(word_indices, edges)`` for each batch of chunks with the same padded length.

        ``edges`` holds piece IDs, indexed by piece length minus one, start position and chunk.

        Words are split into chunks between any two bytes that are never adjacent in a piece. Every
        segmentation has a boundary there, so a word's marginal is the product of those of its chunks.
        """
        data, offsets = text_bytes(words)
        data = np.insert(data, offsets[:-1], ord(" "))
        word_indices = counts_to_parent_indices(np.diff(offsets) + 1)
        is_chunk_start = np.diff(word_indices, prepend=-1) > 0
        is_chunk_start[1:] |= ~self._in_a_piece[data[:-1], data[1:]]
        starts = np.flatnonzero(is_chunk_start)
        lengths = np.diff(starts, append=len(data))
        padded_lengths = np.where(
            lengths > _MAX_UNPADDED_LENGTH, 2 ** np.frexp(lengths - 1)[1], lengths
        )
        for padded_length in np.unique(padded_lengths):
            chunks = np.flatnonzero(padded_lengths == padded_length)
            positions = np.arange(padded_length)[:, None]
            is_padding = positions >= lengths[chunks]
            # 0xFF never occurs in UTF-8, so no piece can extend into the padding.
            chunk_bytes = np.where(
                is_padding, 0xFF, data.take(starts[chunks] + positions, mode="clip")
            )
            edges = np.stack(list(self._layers(chunk_bytes)))
            edges[0, is_padding] = _PADDING
            yield word_indices[starts[chunks]], edges

    def _layers(self, chunk_bytes: np.ndarray) -> Iterator[np.ndarray]:
        """Traverse the trie from all start positions at once, advancing one byte per layer."""
        starts = cursors = np.arange(chunk_bytes.size)
        nodes = np.zeros(chunk_bytes.size, np.int64)
        while len(starts):
            nodes = (
                self._branches.get_indexer(nodes << 8 | chunk_bytes.ravel()[cursors])
                + 1
            )
            layer = np.full(chunk_bytes.size, _NO_PIECE, np.int32)
            layer[starts] = self._piece_at[nodes]
            yield layer.reshape(chunk_bytes.shape)
            cursors = cursors + chunk_bytes.shape[1]
            is_active = (nodes > 0) & (cursors < chunk_bytes.size)
            starts = starts[is_active]
            cursors = cursors[is_active]
            nodes = nodes[is_active]


def _forward_log_probs(edges: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the total log probability of all paths from a chunk's start to each position."""
    max_piece_length, n_positions, n_chunks = edges.shape
    alpha = np.zeros((n_positions + 1, n_chunks))
    for position in range(n_positions):
        lookback = np.arange(min(max_piece_length, position + 1))
        path_log_probs = (
            alpha[position - lookback] + weights[edges[lookback, position - lookback]]
        )
        alpha[position + 1] = np.logaddexp.reduce(path_log_probs)
    return alpha


def _backward_log_probs(edges: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the total log probability of all paths from each position to a chunk's end."""
    max_piece_length, n_positions, n_chunks = edges.shape
    beta = np.zeros((n_positions + 1, n_chunks))
    for position in reversed(range(n_positions)):
        next_beta = beta[position + 1 : position + 1 + max_piece_length]
        beta[position] = np.logaddexp.reduce(
            weights[edges[: len(next_beta), position]] + next_beta
        )
    return beta


def _piece_scores(vocabulary: SentencePieceVocabulary) -> dict[bytes, float]:
    """Return the score of each non-special piece, adding missing bytes with the minimum score."""
    model = vocabulary.model
    special_token_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    scores = {
        piece.replace(SPACE_MARK, " ").encode(): model.get_score(piece_id)
        for piece_id, piece in enumerate(vocabulary.pieces)
        if not any(check(piece_id) for check in special_token_checks)
    }
    return (
        dict.fromkeys((bytes([byte]) for byte in range(256)), min(scores.values()))
        | scores
    )


def _scores_to_probabilities(scores: np.ndarray) -> np.ndarray:
    """Convert unigram scores (log probabilities) or BPE scores (negated ranks, via Zipf's law)."""
    are_ranks = np.array_equal(scores[:-1], np.round(scores[:-1]))
    unnormalised = (
        1 / (1 + np.minimum(-scores, len(scores))) if are_ranks else np.exp(scores)
    )
    return unnormalised / unnormalised.sum()

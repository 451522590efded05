"""Word-level alignment along a chain of anchors, and extraction of high-scoring local alignments.

An alignment is encoded as an edit script: ``=`` for a match, ``X`` for a substitution, ``I`` for a
word that is only in the text, and ``D`` for one that is only in the source.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate, groupby
from typing import NamedTuple

# A pair of matching words, as (position in the text, position in the source).
Anchor = tuple[int, int]

# Extension past the outer anchors stops after this many edits without a score improvement.
FRUITLESS_EDITS = 5

# Edit penalty during extension. It is much lower than the penalty within a passage, whose
# high-scoring core can offset noisy ends.
EXTENSION_COST = 0.45

_ROUNDING = 1e-9


class LocalAlignment(NamedTuple):
    """Half-open word spans in a text and its source, with their match and edit counts."""

    first_word: int
    end_word: int
    source_first_word: int
    source_end_word: int
    n_equal: int
    n_edits: int


class _Segment(NamedTuple):
    first: int
    end: int
    score_before: float
    score_after: float


def align(
    text: Sequence[int],
    source: Sequence[int],
    chain: Sequence[Anchor],
    edit_cost: float,
    self_offset: float = math.inf,
    min_words: int = 0,
) -> Iterator[LocalAlignment]:
    """Connect the anchors with minimal edits, extend both ends, and yield the best segments.

    A match scores 1 and an edit costs ``edit_cost``. If both sequences come from one document,
    ``text[n]`` and ``source[n + self_offset]`` are the same occurrence and are never aligned.
    Segments shorter than ``min_words`` are extended as far as their score stays non-negative, and
    dropped if they are still too short. Every segment starts and ends with a match.
    """
    (text_pos, source_pos), (last_text_pos, last_source_pos) = chain[0], chain[-1]
    excluded_diagonals = [self_offset + a - b for a, b in chain]
    head = _extend_alignment(
        text[:text_pos][::-1], source[:source_pos][::-1], -excluded_diagonals[0]
    )[::-1]
    gaps = [
        _align_gap(text[a:c], source[b:d], diagonal)
        for (a, b), (c, d), diagonal in zip(chain, chain[1:], excluded_diagonals)
    ]
    tail = _extend_alignment(
        text[last_text_pos:], source[last_source_pos:], excluded_diagonals[-1]
    )
    script = "".join([head, *gaps, tail])
    text_pos, source_pos = text_pos - len(head) + head.count("D"), source_pos - len(
        head
    ) + head.count("I")
    for start, end, *_ in _find_long_segments(script, edit_cost, min_words):
        n_equal = script.count("=", start, end)
        yield LocalAlignment(
            *(
                text_pos + offset - script.count("D", 0, offset)
                for offset in (start, end)
            ),
            *(
                source_pos + offset - script.count("I", 0, offset)
                for offset in (start, end)
            ),
            n_equal,
            end - start - n_equal,
        )


def edit_script(
    text: Sequence[int], source: Sequence[int], excluded_diagonal: float = math.inf
) -> str:
    """Return a minimal edit script for a global alignment that avoids ``excluded_diagonal``."""
    if text == source:
        return "=" * len(text)
    wavefronts = _wavefronts(text, source, excluded_diagonal)
    endpoints = (
        wavefront.get(len(source) - len(text), (-1, "")) for wavefront in wavefronts
    )
    return next(script for pos, script in endpoints if pos == len(text))


def _align_gap(
    text: Sequence[int], source: Sequence[int], excluded_diagonal: float
) -> str:
    """Return the edit script between two anchors, skipping the search for long, dissimilar gaps."""
    max_len = max(len(text), len(source))
    if max_len > 3 * FRUITLESS_EDITS and text != source:
        if 2 * (Counter(text) & Counter(source)).total() < max_len:
            pairwise_script = "".join(
                "=" if a == b else "X" for a, b in zip(text, source)
            )
            return pairwise_script.ljust(max_len, "I" if len(text) == max_len else "D")
    return edit_script(text, source, excluded_diagonal)


def _extend_alignment(
    text: Sequence[int], source: Sequence[int], excluded_diagonal: float
) -> str:
    """Return the best-scoring edit script that aligns a prefix of each sequence."""
    best_score, best_edits, best_script = 0.0, 0, ""
    for edits, wavefront in enumerate(_wavefronts(text, source, excluded_diagonal)):
        script = max((script for _, script in wavefront.values()), key=len)
        score = len(script) - edits - EXTENSION_COST * edits
        if score > best_score:
            best_score = score
            best_edits = edits
            best_script = script
        if edits - best_edits >= FRUITLESS_EDITS:
            break
        if edits == 0 and not _may_gain(
            text[len(best_script) :], source[len(best_script) :]
        ):
            break
    return best_script


def _may_gain(text: Sequence[int], source: Sequence[int]) -> bool:
    """Check whether a matching word is close enough for further edits to improve the score."""
    return not set(text[: FRUITLESS_EDITS + 1]).isdisjoint(
        source[: FRUITLESS_EDITS + 1]
    )


def _wavefronts(
    text: Sequence[int], source: Sequence[int], excluded_diagonal: float
) -> Iterator[dict[int, tuple[int, str]]]:
    """Yield each diagonal's furthest text position and its edit script for 0, 1, 2, ... edits."""
    n_text, n_source = len(text), len(source)
    starts = {0: (0, "")}
    while starts:
        wavefront = {}
        for diagonal, (start, script) in starts.items():
            pos = start
            limit = min(n_text, n_source - diagonal)
            while pos < limit and text[pos] == source[pos + diagonal]:
                pos += 1
            wavefront[diagonal] = pos, script + "=" * (pos - start)
        yield wavefront
        starts = {}
        for diagonal, (pos, script) in wavefront.items():
            for edit, target, start in (
                ("X", diagonal, pos + 1),
                ("I", diagonal - 1, pos + 1),
                ("D", diagonal + 1, pos),
            ):
                is_valid = (
                    start <= n_text
                    and start + target <= n_source
                    and target != excluded_diagonal
                )
                if is_valid and (target not in starts or starts[target][0] < start):
                    starts[target] = start, script + edit


def _find_long_segments(
    script: str, edit_cost: float, min_words: int
) -> Iterator[_Segment]:
    """Yield the maximal scoring segments that span at least ``min_words`` words of the text.

    Consecutive shorter segments are merged as far as their combined score stays non-negative.
    """

    def is_long(segment: _Segment) -> bool:
        start, end, *_ = segment
        return end - start - script.count("D", start, end) >= min_words

    for is_long_group, segments in groupby(
        _maximal_scoring_segments(script, edit_cost), is_long
    ):
        if is_long_group:
            yield from segments
            continue
        short_segments, prev_end = list(segments), 0
        # Suffix minima of the negated end scores. Non-decreasing, so binary search applies.
        min_losses = list(
            accumulate((-seg.score_after for seg in reversed(short_segments)), min)
        )[::-1]
        for seg in short_segments:
            last = short_segments[
                bisect_right(min_losses, _ROUNDING - seg.score_before) - 1
            ]
            merged = seg._replace(end=last.end, score_after=last.score_after)
            if seg.first >= prev_end and is_long(merged):
                prev_end = merged.end
                yield merged


def _maximal_scoring_segments(script: str, edit_cost: float) -> list[_Segment]:
    """Find all maximal scoring segments (Ruzzo and Tompa, 1999). Runs of matches are not split."""
    segments: list[_Segment] = []
    score, prev_end = 0.0, 0
    for run in re.finditer("=+", script):
        start = run.start()
        score_before = score - edit_cost * (run.start() - prev_end)
        score = score_before + len(run[0])
        prev_end = run.end()
        for i in reversed(range(len(segments))):
            if segments[i].score_before < score_before:
                if segments[i].score_after >= score:
                    break
                start = segments[i].first
                score_before = segments[i].score_before
                del segments[i:]
        segments.append(_Segment(start, prev_end, score_before, score))
    return segments

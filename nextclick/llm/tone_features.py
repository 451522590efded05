"""Dense features for toxicity classification, computed independently from each full text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nextclick.llm.abusive_terms import SECOND_PERSON, WORD_LISTS, Terms
from nextclick.llm.toxic_lexicon import Lexicon
from nextclick.llm.words import WordSpans

_LEXICONS = (*WORD_LISTS, "learned_term", "strong_term", "learned_stem")
_METRICS = ("density", "total", "strongest", "peak", "near_reader")
_STYLE_PATTERNS = {
    "exclaimed": r"!\W*$",
    "asked": r"\?\W*$",
    "repeated_marks": r"[!?]{2}",
    "masked": r"\pL[*#]{2}|[*#]{2}\pL",
}

FEATURES = (
    *[f"{lexicon}_{metric}" for lexicon in _LEXICONS for metric in _METRICS],
    *[f"{style}_rate" for style in _STYLE_PATTERNS],
    "second_person_rate",
    "capitals_rate",
    "mixed_case_rate",
    "spelled_out_rate",
    "disguised_rate",
    "disguised_abuse_rate",
    "n_words",
)

# The peak metric is the maximum total weight in a sliding window of this many words, which keeps a
# long text from diluting a short toxic passage.
_PEAK_WINDOW_WORDS = 50
_STRONG_WEIGHT = 3.0


def tone_features(texts: pa.Array, lexicon: Lexicon, folds: np.ndarray) -> np.ndarray:
    """Return one row of ``FEATURES`` per text, using out-of-fold lexicon weights.

    Densities and rates are per word. ``near_reader`` is the maximum of a matched word's weight
    divided by its distance in words to a second-person pronoun. A text with no words is all zeros.
    """
    terms = Terms.of(texts)
    words, spellings = terms.words, terms.spellings
    pronouns = terms.places(pc.is_in(terms.plain, pa.array(SECOND_PERSON)))
    word_list_hits = [
        terms.places(pc.is_in(terms.plain, pa.array(word_list)))
        for word_list in WORD_LISTS.values()
    ]
    positions, weights = lexicon.hits(terms, terms.plain, folds)
    is_strong = weights >= _STRONG_WEIGHT
    lexicon_hits = [
        *[(matches, np.ones(len(matches))) for matches in word_list_hits],
        (positions, weights),
        (positions[is_strong], weights[is_strong]),
        lexicon.hits(terms, terms.stems(), folds),
    ]

    abusive_positions = np.unique(np.concatenate([*word_list_hits, positions]))
    is_multi_char = pc.greater(pc.utf8_length(terms.plain), 1)
    single_letters = terms.places(
        pc.and_not(pc.utf8_is_alpha(terms.plain), is_multi_char)
    )
    triple_ends = single_letters[2:][single_letters[2:] == single_letters[:-2] + 2]
    style_hits = [
        *[
            terms.places(pc.match_substring_regex(spellings, pattern))
            for pattern in _STYLE_PATTERNS.values()
        ],
        pronouns,
        terms.places(pc.and_(pc.utf8_is_upper(spellings), is_multi_char)),
        terms.places(pc.match_substring_regex(spellings, r"[a-z][A-Z]")),
        triple_ends[words.rows[triple_ends] == words.rows[triple_ends - 2]],
        terms.places(terms.is_disguised),
        abusive_positions[terms.is_disguised[terms.codes[abusive_positions]]],
    ]
    columns = [
        column
        for hits in lexicon_hits
        for column in _compute_lexicon_metrics(words, pronouns, *hits)
    ]
    counts = [
        np.bincount(words.rows[matches], minlength=len(texts)) for matches in style_hits
    ]
    return np.column_stack(
        [*columns, *(counts / np.maximum(words.counts, 1)), words.counts]
    )


def _compute_lexicon_metrics(
    words: WordSpans, pronouns: np.ndarray, positions: np.ndarray, weights: np.ndarray
) -> list[np.ndarray]:
    """Compute each text's ``_METRICS`` for one lexicon from its match positions and weights."""
    rows = words.rows[positions]
    n_texts = len(words.counts)

    def max_per_text(values: np.ndarray) -> np.ndarray:
        maxima = np.zeros(n_texts)
        np.maximum.at(maxima, rows, values)
        return maxima

    # Quantize so cumulative sums are exact and a text's features don't depend on preceding texts.
    weights = np.round(weights * 1024) / 1024
    totals = np.bincount(rows, weights, n_texts)
    prefix_sums = np.append(0, weights.cumsum())
    window_ends = np.searchsorted(
        positions, np.minimum(positions + _PEAK_WINDOW_WORDS, words.bounds[rows + 1])
    )

    proximity = np.zeros(len(positions))
    padded_pronouns = np.concatenate([[-1], pronouns, [len(words.rows)]])
    for side, offset in (("left", -1), ("right", 0)):
        nearest = padded_pronouns[
            np.searchsorted(padded_pronouns, positions, side) + offset
        ]
        in_same_text = (words.bounds[rows] <= nearest) & (
            nearest < words.bounds[rows + 1]
        )
        proximity = np.maximum(proximity, in_same_text / abs(nearest - positions))
    window_sums = prefix_sums[window_ends] - prefix_sums[:-1]
    densities = totals / np.maximum(words.counts, 1)
    return [
        densities,
        totals,
        max_per_text(weights),
        max_per_text(window_sums),
        max_per_text(weights * proximity),
    ]

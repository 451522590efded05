"""Toxicity word lists and normalization of obfuscated spellings."""

from __future__ import annotations

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nextclick.llm.words import WordSpans, split_words

# Common abusive terms in English, German, French and Spanish, by category. Corpus-specific terms
# are learned from labels.
WORD_LISTS = {
    "insult": """
        clown coward cretin creep disgusting dumb fool freak idiot idiots ignorant imbecile jerk
        loser losers moron morons pathetic scum stupid trash ugly useless worthless
        abschaum depp dumm dummkopf trottel versager
        abruti connard crétin débile imbécile minable
        basura estúpido idiota imbécil inútil tonto
    """.split(),
    "profanity": """
        asshole bastard bitch bullshit crap damn fuck fucking piss shit
        arschloch scheiße verdammt
        merde putain salaud
        cabrón joder mierda
    """.split(),
    "threat": """
        destroy hate hurt kill punch shoot stab strangle
        hasse töten umbringen
        crève déteste tuer
        matar muérete odio
    """.split(),
}

# Second-person pronouns in the same languages.
SECOND_PERSON = """
    you your yours yourself yourselves you're you’re u ur
    du dich dir dein deine euch
    tu toi ton ta tes vous votre
    tú te tus usted ustedes
""".split()

# Map leetspeak characters back to letters and remove separators inserted between letters.
_DEOBFUSCATION_TABLE = str.maketrans("013457@$!", "oieastasi", "._-*+")
_OBFUSCATED_PATTERN = r"\pL[013457@$!*#]+\pL|^[1@$]\pL{3}|(?:\pL[-._+]){2}\pL"
_ELONGATED_PATTERN = "|".join(letter * 3 for letter in string.ascii_lowercase)
_REPEATED_CHARS = re.compile(r"(.)\1+")
_EDGE_PUNCTUATION = "!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~«»“”„‘’¡¿…"
_STEM_LENGTH = 5

_TERMS_BY_COLLAPSED_FORM = {
    _REPEATED_CHARS.sub(r"\1", w): w for words in WORD_LISTS.values() for w in words
}


@dataclass(frozen=True)
class Terms:
    """Dictionary-encoded words of a batch of texts. Each distinct spelling is normalized once.

    Attributes:
        words: Spans of the words in the texts.
        codes: Index into ``spellings`` for each word.
        spellings: Distinct words in their original form.
        plain: Normalized term per spelling: lowercased, trimmed of punctuation and deobfuscated.
        is_disguised: Whether each spelling has substituted, separated or elongated letters.
    """

    words: WordSpans
    codes: np.ndarray
    spellings: pa.Array
    plain: pa.Array
    is_disguised: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Terms:
        """Tokenize valid UTF-8 texts on ASCII whitespace and normalize the words."""
        words = split_words(texts)
        codes, spellings = words.encode()
        spellings = spellings.cast(pa.string())
        normalized = pc.utf8_trim(pc.utf8_lower(spellings), _EDGE_PUNCTUATION)
        is_obfuscated = pc.match_substring_regex(
            normalized, f"{_OBFUSCATED_PATTERN}|{_ELONGATED_PATTERN}"
        )
        deobfuscated = pa.array(
            map(_deobfuscate, normalized.filter(is_obfuscated).to_pylist()), pa.string()
        )
        normalized = pc.replace_with_mask(normalized, is_obfuscated, deobfuscated)
        return cls(
            words,
            codes,
            spellings,
            normalized,
            is_obfuscated.to_numpy(zero_copy_only=False),
        )

    def stems(self) -> pa.Array:
        """Return each term's prefix, with a leading space to distinguish it from a full term."""
        prefixes = pc.utf8_slice_codeunits(self.plain, 0, _STEM_LENGTH)
        return pc.binary_join_element_wise("", prefixes, " ")

    def places(self, spelling_mask: pa.Array | np.ndarray) -> np.ndarray:
        """Return the ascending indices of the words whose spelling is selected by the mask."""
        return np.flatnonzero(np.asarray(spelling_mask)[self.codes])


def _deobfuscate(spelling: str) -> str:
    collapsed = _REPEATED_CHARS.sub(r"\1", spelling.translate(_DEOBFUSCATION_TABLE))
    return _TERMS_BY_COLLAPSED_FORM.get(collapsed, collapsed)

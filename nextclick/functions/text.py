"""Exact string matching on code points, with no trimming, case folding or normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import length, regexp_replace, translate


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether all of ``text`` matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def contains_substring(text: Column, substring: Column, start_at: Column) -> Column:
    """Check whether ``substring`` occurs in ``text`` at position ``start_at``.

    1 is the first character, -3 the third from last, and null means anywhere. A position outside
    the text never matches.
    """
    is_in_bounds = F.abs(start_at).between(1, length(text))
    matches_at_position = (
        text.substr(start_at, length(substring)) == substring
    ) & is_in_bounds
    return text.contains(substring) & (start_at.isNull() | matches_at_position)


def safe_name(name: Column) -> Column:
    r"""Sanitize a feature name for export: trailing ``\N`` to ``N``, dots and spaces to ``_``."""
    return translate(regexp_replace(name, r"\\N\z", "N"), ". ", "__")

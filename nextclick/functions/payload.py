"""Event payload parsing. Key-value entries are read by position because keys are unreliable."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    regexp_extract_all,
    split,
    substring_index,
)

ENTRY_SEPARATOR = "\x02"
VALUE_SEPARATOR = "\x03"


def entries(payload: Column) -> Column:
    """Split a payload into its entries, preserving order and empty entries."""
    return split(payload, ENTRY_SEPARATOR)


def entry_at(payload: Column, position: int) -> Column:
    """Return the entry at zero-based ``position`` without a full split; empty if it is absent."""
    padded = concat(payload, lit(ENTRY_SEPARATOR * position))
    prefix = substring_index(padded, ENTRY_SEPARATOR, position + 1)
    return substring_index(prefix, ENTRY_SEPARATOR, -1)


def entry_key(entry: Column) -> Column:
    """Return the key (first field) of an entry."""
    return substring_index(entry, VALUE_SEPARATOR, 1)


def entry_value(entry: Column) -> Column:
    """Return the value (second field) of an entry, or null if it has only one field."""
    return get(split(entry, VALUE_SEPARATOR), 1)


def extract_validated_value(
    payload: Column, position: int, pattern: str, required_pos: int
) -> Column:
    """Return the value at ``position`` if it matches ``pattern``, otherwise null.

    The earlier entry at ``required_pos`` must also have a value.

    This is deliberately a single expression. Spark inlines an expression into every filter on its
    result, so separate checks would each parse the payload again.
    """
    skip_entry = r"(?:[^\x02]*+\x02)"
    key = r"[^\x02\x03]*+\x03"
    prefix = rf"\A{skip_entry}{{{required_pos}}}{key}{skip_entry}{{{position - required_pos}}}{key}"
    matches = regexp_extract_all(
        payload, lit(rf"{prefix}({pattern})(?![^\x02\x03])"), 1
    )
    return get(matches, 0)

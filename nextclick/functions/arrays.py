"""Column expressions for fixed-length arrays."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, lit


def array_literal(values: Sequence[object], element_type: str) -> Column:
    """Build an array literal from one JSON string, since ``lit`` makes a JVM call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def elementwise_mean(
    array_col: str, length: int, weight_col: str | None = None
) -> Column:
    """Aggregate an array column into its element-wise mean, optionally weighted.

    Each element is summed separately, so arrays are partially aggregated before the shuffle and
    never exploded. Dividing only at the end ensures equal sums give equal means, preserving ties.
    """
    factor, total = (
        (f" * `{weight_col}`", f"sum(`{weight_col}`)")
        if weight_col
        else ("", "count(1)")
    )
    means = ", ".join(
        f"sum(`{array_col}`[{i}]{factor}) / {total}" for i in range(length)
    )
    return expr(f"array({means})").cast("array<double>")

"""Job registry used by the CLI to look up jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from nextclick.plans import (
    encoding,
    evaluation,
    modelling,
    popularity,
    preparation,
    profiling,
    training_sets,
    users,
)

_MODULES = (
    preparation,
    profiling,
    users,
    encoding,
    training_sets,
    modelling,
    evaluation,
    popularity,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions that take ``(spark, data_dir, ...)``, by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }

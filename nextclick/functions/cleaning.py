"""Column expressions for cleaning the log's categorical and date columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, substring_index, when

from nextclick.config import MISSING
from nextclick.functions.text import is_full_match

# Network types frequent enough to keep their own category, and the catch-all for the rest.
COMMON_NETWORKS = ("wifi", "4G")
OTHER_NETWORK = "other_net"


def category(value: Column) -> Column:
    """Replace null with ``MISSING`` so that missing values form their own category."""
    return coalesce(value, lit(MISSING))


def clean_nettype(nettype: Column) -> Column:
    """Normalize ``Wifi`` to ``wifi``, leaving all other values unchanged."""
    return when(nettype == "Wifi", "wifi").otherwise(nettype)


def clean_uaos(uaos: Column) -> Column:
    """Normalize all operating system names that start with ``Win`` to ``Win``."""
    return when(uaos.startswith("Win"), "Win").otherwise(uaos)


def clean_category(column: str) -> Column:
    """Return a log column as a category, normalizing ``nettype`` and ``uaos`` values."""
    cleaner = {"nettype": clean_nettype, "uaos": clean_uaos}.get(column)
    return category(cleaner(col(column)) if cleaner else col(column))


def collapse_other_categories(value: Column, keep: Sequence[str], other: str) -> Column:
    """Replace every value not in ``keep``, including null, with ``other``."""
    return when(value.isin(*keep), value).otherwise(other)


def day_of_month(logdate: Column) -> Column:
    """Extract the last two digits of a yyyyMMdd date as a number."""
    return F.abs(logdate % 100)


def event_hour(eventtime: Column) -> Column:
    """Truncate a ``yyyy-MM-dd HH:mm:ss`` string to ``yyyy-MM-dd HH``, or return null if invalid.

    Validation uses ``timestamp_ntz``, so a DST gap in the session time zone can't reject an hour.
    """
    is_well_formed = is_full_match(eventtime, r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d")
    is_valid_time = eventtime.try_cast("timestamp_ntz").isNotNull()
    return when(is_well_formed & is_valid_time, substring_index(eventtime, ":", 1))

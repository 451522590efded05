"""Size-bounded groups of near-duplicate shingle sets, delta-encoded against a pivot set."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, fields
from fractions import Fraction
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, struct

from nextclick.arrow_steps import Columns, map_batches, transpose
from nextclick.llm.shingles import prefix_lengths
from nextclick.llm.words import flatten_lists, counts_to_parent_indices, ranges

MAX_MEMBERS = 1024
MAX_SHINGLES = 1_000_000

_COLUMN_BLOCK_SIZE = 2048


class _ShingleSet(NamedTuple):
    kin: int
    node: int
    size: int
    copies: int
    shared: np.ndarray


@dataclass(frozen=True)
class SetGroup:
    """A group of similar sets, stored as deltas from the first set (the pivot).

    Attributes:
        nodes: ID of each set.
        sizes: Number of shingles in each set, including unshared ones.
        copies: Number of documents that have exactly that set.
        pivot: Sorted shared shingles of the first set.
        flips: Concatenated deltas, each the symmetric difference between a set's shared shingles
            and the pivot.
        flip_counts: Length of each set's delta in ``flips``.
    """

    nodes: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    pivot: np.ndarray
    flips: np.ndarray
    flip_counts: np.ndarray

    @classmethod
    def unpack(cls, members: pa.StructArray) -> Iterator[SetGroup]:
        """Deserialize the ``members`` column produced by :func:`build_set_groups`."""
        return map(cls, *(_split(members.field(name)) for name in _FIELDS))

    def overlaps(self, other: SetGroup) -> np.ndarray:
        """Return the pairwise intersection sizes between this group's sets and ``other``'s.

        Only the pivots are intersected directly. Each pair's size is derived from that result by
        adding corrections for either set's delta and for the shingles in both deltas.
        """
        result = np.add.outer(self._change_against(other), other._change_against(self))
        result += _isin_sorted(self.pivot, other.pivot).sum()
        common_deltas = np.intersect1d(self.flips, other.flips)
        for offset in range(0, len(common_deltas), _COLUMN_BLOCK_SIZE):
            columns = common_deltas[offset : offset + _COLUMN_BLOCK_SIZE]
            result += self._signs_of(columns) @ other._signs_of(columns).T
        return result.astype(np.int64)

    def settled(self, other: SetGroup, threshold: Fraction) -> bool | None:
        """Return True if all cross-group pairs are similar, False if none are, None if undecided.

        Two sets are similar if their symmetric difference is at most a fixed fraction of their
        combined size. By the triangle inequality, that difference is within the sets' delta sizes
        of the difference between the pivots.
        """
        numerator = threshold.numerator
        denominator = threshold.denominator
        pivot_distance = (denominator + numerator) * len(
            np.setxor1d(self.pivot, other.pivot, assume_unique=True)
        )

        def compute_slack(group: SetGroup, sign: int) -> np.ndarray:
            size_changes = np.bincount(
                counts_to_parent_indices(group.flip_counts),
                group._signs,
                len(group.nodes),
            )
            n_unshared = group.sizes - len(group.pivot) - size_changes
            n_differing = n_unshared + sign * group.flip_counts
            return (denominator - numerator) * group.sizes - (
                denominator + numerator
            ) * n_differing

        if (
            compute_slack(self, 1).min() + compute_slack(other, 1).min()
            >= pivot_distance
        ):
            return True
        return (
            False
            if compute_slack(self, -1).max() + compute_slack(other, -1).max()
            < pivot_distance
            else None
        )

    @cached_property
    def _signs(self) -> np.ndarray:
        return np.where(_isin_sorted(self.flips, self.pivot), -1.0, 1.0)

    def _change_against(self, other: SetGroup) -> np.ndarray:
        corrections = self._signs * _isin_sorted(self.flips, other.pivot)
        return np.bincount(
            counts_to_parent_indices(self.flip_counts), corrections, len(self.nodes)
        ).astype(float)

    def _signs_of(self, columns: np.ndarray) -> np.ndarray:
        signs = np.zeros((len(self.nodes), len(columns)), np.float32)
        mask = _isin_sorted(self.flips, columns)
        indices = counts_to_parent_indices(self.flip_counts)[mask], np.searchsorted(
            columns, self.flips[mask]
        )
        signs[indices] = self._signs[mask]
        return signs


_FIELDS = tuple(field.name for field in fields(SetGroup))
_ENTRY_FIELDS = ("shingle", "size", "reach")


def build_set_groups(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Group distinct sets into rows of ``family`` (group ID), ``members`` and index ``entries``.

    Sets with the same ``kin`` key are sorted together and split into size-bounded groups, so a
    large cluster of near-duplicates is spread over many tasks. The grouping affects only the
    join's performance, not its result.
    """
    columns = (*_FIELDS, *_ENTRY_FIELDS)

    def group_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            scalar_columns = [
                batch[name].to_pylist() for name in _ShingleSet._fields[:-1]
            ]
            runs = _runs(map(_ShingleSet, *scalar_columns, _split(batch["shared"])))
            yield transpose(
                (row for run in runs for row in _group_by_pivot(run, threshold)),
                *columns,
            )

    sort_keys = ["kin", "size", "node"]
    sorted_df = (
        sets.select(*_ShingleSet._fields)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    schema = ", ".join(f"`{name}` array<bigint>" for name in columns)
    return map_batches(sorted_df, group_batches, schema).select(
        col("nodes")[0].alias("family"),
        struct(*_FIELDS).alias("members"),
        arrays_zip(*_ENTRY_FIELDS).alias("entries"),
    )


def _runs(sets: Iterable[_ShingleSet]) -> Iterator[list[_ShingleSet]]:
    """Yield runs of consecutive sets with the same ``kin`` key, split at the group size limits."""
    run: list[_ShingleSet] = []
    n_shingles = 0
    for shingle_set in sets:
        if run and (
            shingle_set.kin != run[0].kin
            or len(run) == MAX_MEMBERS
            or n_shingles > MAX_SHINGLES
        ):
            yield run
            run, n_shingles = [], 0
        run.append(shingle_set)
        n_shingles += shingle_set.size
    if run:
        yield run


def _group_by_pivot(run: list[_ShingleSet], threshold: Fraction) -> Iterator[tuple]:
    """Greedily group a run, using the first remaining set as each group's pivot.

    A set joins the group if its delta from the pivot is smaller than its own size.
    """
    while run:
        pivot = np.sort(run[0].shared)
        candidates = [
            (candidate, np.setxor1d(candidate.shared, pivot, assume_unique=True))
            for candidate in run
        ]
        members, deltas = zip(
            *[
                (candidate, delta)
                for candidate, delta in candidates
                if len(delta) < candidate.size
            ]
        )
        run = [
            candidate for candidate, delta in candidates if len(delta) >= candidate.size
        ]
        _, nodes, sizes, copies, shared_shingles = zip(*members)
        entries = _build_index_entries(np.array(sizes), shared_shingles, threshold)
        yield nodes, sizes, copies, pivot, np.concatenate(deltas), list(
            map(len, deltas)
        ), *entries


def _build_index_entries(
    sizes: np.ndarray, shared_shingles: tuple[np.ndarray, ...], threshold: Fraction
) -> tuple:
    """Return the members' distinct prefix shingles, each with its minimum size and maximum reach.

    The reach encodes the positional filter: it is the size of the largest set that can still meet
    the threshold if this shingle is the first one the two sets have in common.
    """
    n_unshared = sizes - [len(member_shingles) for member_shingles in shared_shingles]
    counts = prefix_lengths(sizes, threshold) - n_unshared
    prefixes = np.concatenate(
        [
            member_shingles[:count]
            for member_shingles, count in zip(shared_shingles, counts)
        ]
    )
    sizes = np.repeat(sizes, counts)
    positions = ranges(n_unshared, counts)
    numerator = threshold.numerator
    denominator = threshold.denominator
    reaches = (sizes - positions) * (numerator + denominator) // numerator - sizes
    shingles, first_indices, inverse = np.unique(
        prefixes, return_index=True, return_inverse=True
    )
    max_reaches = reaches[first_indices]
    np.maximum.at(max_reaches, inverse, reaches)
    return shingles, sizes[first_indices], max_reaches


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def _split(list_array: pa.Array) -> list[np.ndarray]:
    values, counts = flatten_lists(list_array)
    return np.split(values, np.cumsum(counts))[:-1]

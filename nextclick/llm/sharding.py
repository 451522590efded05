"""Partition a corpus into contiguous shards, minimising the size of the largest shard."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    exists,
    expr,
    get,
    greatest,
    lit,
    md5,
    octet_length,
    unhex,
    when,
    zeroifnull,
)

from nextclick.config import SEED
from nextclick.functions.arrays import array_literal
from nextclick.llm.documents import text_or_empty, unpack, row_struct
from nextclick.llm.offsets import with_offsets
from nextclick.scratch import materialize, scratch_scope

# Groups near a split point are collected to the driver in pages of about this many groups.
GROUPS_PER_PAGE = 64


def assign_shards(
    documents: DataFrame,
    n_shards: int,
    size: Column | None = None,
    group: Column | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot``, the row's consecutive zero-based index in its shard.

    Groups are ordered by a seeded hash and never split. A binary search finds the smallest capacity
    at which greedy packing needs at most ``n_shards``. Among the split points that respect this
    capacity, those closest to an even split are chosen. Rows are shuffled once and returned in shard
    order. A group may be as large as the whole table, since it is sorted and summed across tasks.

    Args:
        size: Size of each row. Defaults to the text's UTF-8 byte length plus one for a separator.
        group: Grouping key. Rows with the same value go to the same shard. Defaults to the text.

    Null texts and null group keys are treated as empty strings. A size that is null or below 1 is
    treated as 1. Within a group, slots are ordered by ``doc_id``, nulls first; duplicate rows each
    get their own slot. A shard is empty only if there are too few groups or some exceed the average
    shard size. Extra columns pass through unless their name collides with an added column. Empty
    input produces empty output.
    """
    if n_shards < 1:
        raise ValueError(f"n_shards must be at least 1, not {n_shards}")
    size = octet_length(text_or_empty()) + 1 if size is None else size
    group_key = (
        text_or_empty() if group is None else coalesce(group.cast("string"), lit(""))
    )
    rows = documents.select(
        row_struct(),
        "doc_id",
        greatest(size.cast("bigint"), lit(1)).alias("size"),
        unhex(md5(concat(lit(f"{seed}:"), group_key))).alias("group"),
    )
    rows_with_offsets = with_offsets(rows, ["group", "doc_id"])
    groups = rows_with_offsets.groupBy("group").agg(
        F.min("offset").alias("start"),
        F.max(col("offset") + col("size")).alias("end"),
        F.min("row_no").alias("start_row"),
        F.max(col("row_no") + 1).alias("end_row"),
    )
    with scratch_scope(documents.sparkSession):
        start_offsets, start_rows = _find_shard_boundaries(
            materialize(groups.drop("group"), "groups"), n_shards
        )

    @arrow_udf("int")
    def lookup_shard(offsets: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(start_offsets, offsets, "right") - 1, pa.int32()
        )

    slot = col("row_no") - get(array_literal(start_rows, "bigint"), "shard")
    sharded = rows_with_offsets.withColumn("shard", lookup_shard("offset")).withColumn(
        "slot", slot
    )
    return unpack(sharded, "size", "shard", "slot")


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write each shard as a Parquet partition ``shard=<n>`` under ``folder``, which must be new.

    A shard spans several files, so no single task has to write all of it. Each file is sorted by
    ``slot``.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )


def _find_shard_boundaries(
    groups: DataFrame, n_shards: int
) -> tuple[list[int], list[int]]:
    """Return each shard's start offset and start row, collecting only groups near the split points.

    Ranges not yet collected are assumed to be splittable anywhere, which can only lower the
    capacity. So once every split point is on a real group boundary, the result is globally optimal.
    """
    n_groups, total_size, n_rows = groups.agg(
        count("*"), zeroifnull(F.max("end")), zeroifnull(F.max("end_row"))
    ).first()
    page_size = GROUPS_PER_PAGE * total_size // max(n_groups, 1)
    group_end_by_start: dict[int, int] = {}
    row_by_offset = {0: 0, total_size: n_rows}
    while True:
        splitter = RangeSplitter(total_size, sorted(group_end_by_start.items()))
        split_points = splitter.cuts(n_shards, splitter.least_capacity(n_shards))
        unresolved_pages = [
            point // page_size for point in split_points if point not in row_by_offset
        ]
        if not unresolved_pages:
            return split_points, [row_by_offset[point] for point in split_points]
        pages = sorted(
            {page + delta for page in unresolved_pages for delta in (-1, 0, 1)}
        )
        for start, end, start_row, end_row in groups.filter(
            _overlaps_pages(pages, page_size)
        ).collect():
            group_end_by_start[start] = end
            row_by_offset |= {start: start_row, end: end_row}


def _overlaps_pages(pages: list[int], page_size: int) -> Column:
    first_page = expr(f"start div {page_size}")
    last_page = expr(f"`end` div {page_size}")
    starts_in_pages = expr(f"start div {page_size} in ({', '.join(map(str, pages))})")
    spans_any_page = exists(
        array_literal(pages, "bigint"), lambda page: page.between(first_page, last_page)
    )
    return when(first_page == last_page, starts_in_pages).otherwise(spans_any_page)


class RangeSplitter:
    """Splits the offset range from 0 to ``total_size`` without splitting any of the given groups."""

    def __init__(self, total_size: int, groups: Sequence[tuple[int, int]]) -> None:
        self._total = total_size
        self._starts = [-1, *(start for start, _ in groups)]
        self._ends = [0, *(end for _, end in groups)]

    def least_capacity(self, n_shards: int) -> int:
        """Return the smallest capacity at which greedy packing fits the range into ``n_shards``."""

        def is_feasible(capacity: int) -> bool:
            packed_size = 0
            for _ in range(n_shards):
                packed_size = self._at_or_before(packed_size + capacity)
            return packed_size == self._total

        return bisect_left(range(self._total + 1), True, key=is_feasible)

    def cuts(self, n_shards: int, capacity: int) -> list[int]:
        """Return each shard's start offset, as close to an even split as ``capacity`` allows."""
        min_starts = [self._total]
        for _ in range(n_shards - 1):
            min_starts.append(self._at_or_after(min_starts[-1] - capacity))
        split_points = [0]
        for n_remaining in range(n_shards - 1, 0, -1):
            start = split_points[-1]
            target = start + (self._total - start + n_remaining) // (n_remaining + 1)
            before = self._at_or_before(target)
            after = self._at_or_after(target)
            nearest = (
                before
                if before > start and target - before <= after - target
                else after
            )
            split_points.append(
                min(
                    max(nearest, min_starts[n_remaining]),
                    self._at_or_before(start + capacity),
                )
            )
        return split_points

    def _at_or_before(self, offset: int) -> int:
        group_index = bisect_right(self._starts, offset) - 1
        return (
            self._starts[group_index]
            if offset < self._ends[group_index]
            else min(offset, self._total)
        )

    def _at_or_after(self, offset: int) -> int:
        offset = max(offset, 0)
        return max(offset, self._ends[bisect_left(self._starts, offset) - 1])

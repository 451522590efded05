"""Generate candidate pairs from an inverted index of prefix shingles, with size and position filters."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from nextclick.arrow_steps import Columns, map_batches, transpose
from nextclick.operators.joins import join_lookup
from nextclick.scratch import materialize

# Longer posting lists are hash-partitioned into parts of about this size, and each pair of parts
# is compared within one task.
PART_ENTRIES = 500

_PAIRS_AT_ONCE = 200_000


class IndexEntry(NamedTuple):
    """A family's entry in a shingle's posting list.

    ``reach`` is the largest set size the entry can match. It decreases with the shingle's position.
    """

    size: int
    reach: int
    family: int
    part: int


def find_candidate_pairs(families: DataFrame) -> DataFrame:
    """Return the distinct (``left``, ``right``) pairs of families that may contain similar sets."""
    entries = families.select("family", inline("entries"))
    shingle_counts = entries.groupBy("shingle").count().filter("count > 1")
    n_parts = ceil(col("count") / PART_ENTRIES).alias("n_parts")
    parts_per_shingle = materialize(shingle_counts.select("shingle", n_parts), "lists")
    tiles = (
        join_lookup(entries, parts_per_shingle, "shingle")
        .withColumn("part", pmod(xxhash64("family"), "n_parts"))
        .withColumn("other", explode(sequence(lit(0), col("n_parts") - 1)))
        .groupBy(
            "shingle",
            least("part", "other").alias("low"),
            greatest("part", "other").alias("high"),
        )
        .agg(collect_list(struct(*IndexEntry._fields)).alias("entries"))
    )
    return map_batches(tiles, _scan_tiles, "left bigint, right bigint").distinct()


def find_matching_entries(
    probes: Sequence[IndexEntry], postings: Sequence[IndexEntry]
) -> Iterator[tuple[int, int]]:
    """Yield the family ids of each probe and posting where neither's size exceeds the other's reach.

    Postings are grouped into blocks by set size, each sorted by position. The first entry to fail
    the position filter prunes the rest of its block, for this probe and for all larger ones.
    """
    sorted_postings = sorted(postings, key=lambda entry: (entry.size, -entry.reach))
    blocks = [
        list(block)
        for _, block in groupby(sorted_postings, key=lambda entry: entry.size)
    ]
    for probe in sorted(probes):
        for block in blocks:
            if block[0].size > probe.reach:
                break
            for index, entry in enumerate(block):
                if entry.reach < probe.size:
                    del block[index:]
                    break
                yield probe.family, entry.family
        blocks = list(filter(None, blocks))


def _scan_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    pairs: set[tuple[int, int]] = set()
    for batch in batches:
        columns = pc.list_flatten(batch["entries"]).flatten()
        entries = map(IndexEntry, *(column.to_numpy().tolist() for column in columns))
        tile_columns = (
            batch["low"],
            batch["high"],
            pc.list_value_length(batch["entries"]),
        )
        for low, high, length in zip(*(column.to_pylist() for column in tile_columns)):
            tile = list(islice(entries, length))
            parts = [
                [entry for entry in tile if entry.part == part] for part in (low, high)
            ]
            pairs.update(
                (min(a, b), max(a, b))
                for a, b in find_matching_entries(*parts)
                if a != b
            )
            if len(pairs) > _PAIRS_AT_ONCE:
                yield transpose(pairs, "left", "right")
                pairs = set()
    yield transpose(pairs, "left", "right")

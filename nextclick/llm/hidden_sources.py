"""Find passage sources that lie between the first and latest occurrences of a text's seeds.

Seeds (word n-grams) form a *dense span* if they extend over the minimum passage length and cover
most of it. When a text has a dense span outside the passages found so far, this module searches for
every earlier location that shares a dense span with it.

The span's seeds are counted across the corpus, and the rarest are selected as probes until the rest
no longer form a dense span. Every matching location therefore contains a probe, and the probes are
joined to all their earlier occurrences, with no cap on the count. A frequent seed becomes a probe
only if seeds that are at least as frequent form a dense span on their own.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, substring, xxhash64

from nextclick.arrow_steps import Columns, create_local_df, map_batches, transpose
from nextclick.llm.key_filter import BloomFilter
from nextclick.llm.tape import CODE_BYTES, EncodedCorpus, unpack, unpack_all
from nextclick.llm.tasks import broadcast_if_small, map_texts, store_result
from nextclick.llm.words import (
    counts_to_offsets,
    flatten_lists,
    merge_spans,
    counts_to_parent_indices,
    ranges,
    rolling_hashes,
)
from nextclick.operators.joins import join_lookup, measure

_PROBE = ("start", "here", "key", "follows", "first", "context")
_MATCHES_AT_ONCE = 256
_TEXTS_AT_ONCE = 1024
_LOW_BITS = (1 << 21) - 1

# Sentinel word codes: no probe directly precedes this probe, or no word precedes this seed.
_NO_PROBE, _NO_WORD = -1, -2


@dataclass(frozen=True)
class DenseSeedSearch:
    """Search for seeds of ``width`` words that span ``min_words`` with gaps of at most ``max_gap``.

    A span is dense if its seeds cover ``percent`` of it. If that threshold is low, any common line
    next to a common phrase counts as dense, and the matches grow quadratically with corpus size.
    """

    width: int
    min_words: int
    max_gap: int
    percent: int

    def probes(self, tape: EncodedCorpus, texts: DataFrame) -> DataFrame:
        """Materialize the probes for texts with ``start``, ``runs`` and passage word ``spans``."""
        spark = texts.sparkSession
        schema = (
            ", ".join(f"{name} bigint" for name in _PROBE[:-1]) + ", context binary"
        )

        def join_codes(materialized_df: DataFrame) -> DataFrame:
            return tape.texts.select("start", "codes").join(
                broadcast_if_small(materialized_df), "start"
            )

        candidates_df = map_batches(
            texts, self._choose, "start bigint, places array<bigint>"
        )
        positions_df = store_result(spark, "open-places", lambda: candidates_df)
        if not measure(positions_df).rows:
            return create_local_df(spark, [], schema)
        hashed_df = map_batches(
            join_codes(positions_df),
            self._hash,
            "start bigint, here bigint, key bigint",
        )
        seeds_df = store_result(spark, "open-seeds", lambda: hashed_df)
        counted_df = join_codes(
            store_result(spark, "counted", partial(self._counted, tape, seeds_df))
        )
        return store_result(
            spark, "probes", lambda: map_batches(counted_df, self._describe, schema)
        )

    def runs(self, tape: EncodedCorpus, probes_df: DataFrame) -> DataFrame:
        """Return the ``runs`` around shared dense spans, per text ``start`` and source."""
        spark = probes_df.sparkSession
        schema = "key bigint, there bigint, before bigint"
        with _scan(tape, probes_df, self._occurrences, schema) as occurrences_df:
            seeds_df = store_result(spark, "occurrences", lambda: occurrences_df)

        # Skip matches that only extend the previous probe's match, as they yield the same runs.
        matches_df = join_lookup(
            seeds_df, probes_df.select("key", "here", "follows"), "key"
        )
        match_starts_df = matches_df.filter(
            "there < here AND before != follows"
        ).select("here", "there")
        with_source_df = tape.with_source(
            store_result(spark, "matches", lambda: match_starts_df), "there"
        )
        context_start = greatest(col("there") - self._reach, "source_start")
        byte_offset = (CODE_BYTES * (context_start - col("source_start"))).cast("int")
        codes = substring("codes", byte_offset + 1, lit(2 * CODE_BYTES * self._reach))
        source_contexts_df = with_source_df.select(
            "here", "source_start", context_start.alias("origin"), codes.alias("codes")
        )
        probe_contexts_df = probes_df.select("here", "start", "first", "context")
        pairs_df = join_lookup(
            source_contexts_df, probe_contexts_df, "here", salt=xxhash64("origin")
        )
        schema = "start bigint, source_start bigint, here bigint, there bigint, n_words bigint"
        grouped_runs = (
            map_batches(pairs_df, self._compare, schema)
            .distinct()
            .groupBy("start", "source_start")
        )
        return grouped_runs.agg(
            expr("flatten(collect_list(array(here, there, n_words))) AS runs")
        )

    def dense_stretches(self, seeds: np.ndarray) -> list[tuple[int, int]]:
        """Return the half-open index ranges of the dense spans in sorted seed positions."""
        gaps = np.diff(seeds, prepend=seeds[:1])
        break_penalty = -100 * self.width * (len(seeds) + 2)
        scores = 100 * np.minimum(gaps, self.width) - self.percent * gaps
        cum_scores = np.where(
            gaps - self.width > self.max_gap, break_penalty, scores
        ).cumsum()
        suffix_max = np.maximum.accumulate(cum_scores[::-1])[::-1]
        ends = np.searchsorted(
            -suffix_max, (100 - self.percent) * self.width - cum_scores, "right"
        )
        (first_indices,) = np.nonzero(
            seeds[ends - 1] + self.width - seeds >= self.min_words
        )
        last_indices = (ends[first_indices] - 1).tolist()
        return [
            (first, last + 1)
            for first, last in merge_spans([*zip(first_indices.tolist(), last_indices)])
        ]

    def rarest(self, seeds: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the fewest seeds, by ascending ``counts``, whose removal leaves no dense span."""
        seeds_by_count = seeds[np.argsort(counts, kind="stable")]

        def breaks_all_spans(n_probes: int) -> bool:
            return not self.dense_stretches(np.sort(seeds_by_count[n_probes:]))

        return np.sort(
            seeds_by_count[: bisect_left(range(len(seeds)), True, key=breaks_all_spans)]
        )

    @property
    def _reach(self) -> int:
        """Context radius in words: fits a minimal dense span and a run of probes leading to it."""
        return 3 * self.min_words + 2 * (self.max_gap + self.width)

    def _counted(self, tape: EncodedCorpus, seeds_df: DataFrame) -> DataFrame:
        """Return the sorted ``seeds`` per text ``start`` as flattened (position, count) pairs."""
        with _scan(
            tape, seeds_df, self._count, "key bigint, n bigint"
        ) as partial_counts_df:
            totals_df = partial_counts_df.groupBy("key").agg(F.sum("n").alias("n"))
            counts_df = store_result(
                seeds_df.sparkSession, "seed-counts", lambda: totals_df
            )
        sorted_seeds = expr(
            "flatten(sort_array(collect_list(array(here, n)))) AS seeds"
        )
        return (
            join_lookup(seeds_df, counts_df, "key").groupBy("start").agg(sorted_seeds)
        )

    def _choose(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield the positions (``places``) of seeds in dense spans outside the known passages."""
        for texts in _slices(batches, _TEXTS_AT_ONCE):
            positions, source_positions, n_words = (
                flatten_lists(texts["runs"])[0].reshape(-1, 3).T
            )
            positions, source_positions = (
                ranges(run_starts, n_words - self.width + 1)
                for run_starts in (positions, source_positions)
            )
            starts, (spans, counts) = texts["start"].to_numpy(), flatten_lists(
                texts["spans"]
            )
            span_starts, span_ends = np.sort(
                (spans + starts.repeat(counts)).reshape(-1, 2).T
            )
            is_uncovered = span_starts.searchsorted(
                positions + self.width
            ) == span_ends.searchsorted(positions, "right")
            order = np.flatnonzero(is_uncovered)[
                np.lexsort((source_positions[is_uncovered], positions[is_uncovered]))
            ]
            seeds, first_indices, counts = np.unique(
                positions[order], return_index=True, return_counts=True
            )
            dist_to_first, dist_to_latest = (
                seeds
                - source_positions[
                    order[np.stack([first_indices, first_indices + counts - 1])]
                ]
            )
            may_miss_source = (dist_to_first > dist_to_latest) | (
                dist_to_latest < self.min_words
            )
            starts, positions_by_text = np.sort(starts), {}
            for first, end in self.dense_stretches(seeds):
                if may_miss_source[first:end].any():
                    start = starts[starts.searchsorted(seeds[first], "right") - 1]
                    positions_by_text.setdefault(start, []).extend(
                        seeds[first:end].tolist()
                    )
            yield transpose(positions_by_text.items(), "start", "places")

    def _hash(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for text in _slices(batches, 1):
            start, (positions, _) = text["start"][0].as_py(), flatten_lists(
                text["places"]
            )
            keys = self._seeds(text["codes"])[2].view(np.int64)
            yield {
                "start": np.full(len(positions), start),
                "here": positions,
                "key": keys[positions - start],
            }

    def _count(
        self, bloom_filter: Broadcast[BloomFilter], texts: pa.RecordBatch
    ) -> Columns:
        keys, counts = np.unique(
            self._occurrences(bloom_filter, texts)["key"], return_counts=True
        )
        return {"key": keys, "n": counts}

    def _describe(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield each probe's hash, the preceding probe's word code (``follows``) and its context."""
        for text in _slices(batches, 1):
            start = text["start"][0].as_py()
            packed_codes = text["codes"][0].as_py()
            seeds, counts = flatten_lists(text["seeds"])[0].reshape(-1, 2).T
            probe_positions = [
                position
                for first, end in self.dense_stretches(seeds)
                for position in self.rarest(
                    seeds[first:end], counts[first:end]
                ).tolist()
            ]
            codes = unpack(packed_codes, CODE_BYTES)
            probe_set = set(probe_positions)
            rows = []
            keys = rolling_hashes(codes.view(np.uint64), self.width).view(np.int64)
            for position in probe_positions:
                word_offset = position - start
                context_start = max(word_offset - self._reach, 0)
                context = packed_codes[
                    CODE_BYTES
                    * context_start : CODE_BYTES
                    * (word_offset + self._reach)
                ]
                prev_code = (
                    codes[word_offset - 1] if position - 1 in probe_set else _NO_PROBE
                )
                rows.append(
                    (
                        start,
                        position,
                        keys[word_offset],
                        prev_code,
                        start + context_start,
                        context,
                    )
                )
            yield transpose(rows, *_PROBE)

    def _occurrences(
        self, bloom_filter: Broadcast[BloomFilter], texts: pa.RecordBatch
    ) -> Columns:
        rows, word_offsets, keys, prev_codes = self._seeds(texts["text"])
        (hits,) = bloom_filter.value.holds(keys).nonzero()
        source_positions = texts["start"].to_numpy()[rows[hits]] + word_offsets[hits]
        return {
            "key": keys[hits].view(np.int64),
            "there": source_positions,
            "before": prev_codes[hits],
        }

    def _compare(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield all runs common to a match's probe and source contexts if they share a dense span."""
        for matches in _slices(batches, _MATCHES_AT_ONCE):
            rows, word_offsets, keys, _ = self._seeds(matches["context"])
            source_rows, source_offsets, source_keys, _ = self._seeds(matches["codes"])
            keys = keys.view(np.int64) ^ rows
            source_keys = source_keys.view(np.int64) ^ source_rows
            (order,) = np.isin(
                source_keys & _LOW_BITS, keys & _LOW_BITS, kind="table"
            ).nonzero()
            order = order[np.argsort(source_keys[order])]
            lower, upper = map(
                partial(source_keys[order].searchsorted, keys), ("left", "right")
            )
            seed_indices = counts_to_parent_indices(upper - lower)
            source_indices = order[ranges(lower, upper - lower)]
            rows, word_offsets = rows[seed_indices], word_offsets[seed_indices]
            positions = matches["first"].to_numpy()[rows] + word_offsets
            source_positions = (
                matches["origin"].to_numpy()[rows] + source_offsets[source_indices]
            )

            stride = 2 * self._reach + self.max_gap + 1
            strided_positions = rows * stride + word_offsets
            shared_seeds = np.unique(strided_positions[source_positions < positions])
            dense_rows = [
                shared_seeds[first] // stride
                for first, _ in self.dense_stretches(shared_seeds)
            ]
            (selected,) = np.nonzero(
                (source_positions < positions) & np.isin(rows, dense_rows)
            )
            if len(selected):
                selected = selected[
                    np.lexsort(
                        (
                            strided_positions[selected],
                            (positions - source_positions)[selected],
                        )
                    )
                ]
                continues_run = (np.diff(strided_positions[selected]) == 1) & (
                    np.diff(source_positions[selected]) == 1
                )
                (run_starts,) = np.append(True, ~continues_run).nonzero()
                n_words, selected = (
                    np.diff(run_starts, append=len(selected)) + self.width - 1,
                    selected[run_starts],
                )
                key_columns = {
                    name: matches[name].take(rows[selected])
                    for name in ("start", "source_start")
                }
                yield key_columns | {
                    "here": positions[selected],
                    "there": source_positions[selected],
                    "n_words": n_words,
                }

    def _seeds(self, packed_codes: pa.Array) -> tuple[np.ndarray, ...]:
        """Return each seed's row index, word offset, hash and preceding word code."""
        codes, counts = unpack_all(packed_codes, CODE_BYTES)
        row_offsets = counts_to_offsets(counts)
        n_seeds = np.maximum(counts - self.width + 1, 0)
        rows = counts_to_parent_indices(n_seeds)
        positions = ranges(row_offsets[:-1], n_seeds)
        word_offsets = positions - row_offsets[rows]
        keys = rolling_hashes(codes.view(np.uint64), self.width)
        return (
            rows,
            word_offsets,
            keys[positions],
            np.where(word_offsets > 0, codes[positions - 1], _NO_WORD),
        )


@contextmanager
def _scan(
    tape: EncodedCorpus, keys: DataFrame, step: Callable[..., Columns], schema: str
) -> Iterator[DataFrame]:
    """Map ``step`` over all texts with a broadcast Bloom filter of the materialized ``key`` column."""
    bloom_filter = keys.sparkSession.sparkContext.broadcast(
        BloomFilter.of(keys, keys.count())
    )
    yield map_texts(
        tape.texts.selectExpr("start", "codes AS text"),
        partial(step, bloom_filter),
        schema,
    )
    bloom_filter.destroy()


def _slices(batches: Iterable[pa.RecordBatch], n_rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), n_rows):
            yield batch.slice(offset, n_rows)

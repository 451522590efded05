"""Join each k-mer to its first and most recent earlier occurrence, without one row per k-mer.

The encoded corpus is split into segments. Each segment shuffles its k-mers to hash buckets as
packed postings, and each bucket responds only for k-mers that have an earlier occurrence. The
responses are then merged into runs per segment.

Repeats within a task's chunk of a segment are matched locally, and only the first and last
occurrence are shuffled. This limits skew: even a k-mer that occurs in every text sends at most two
postings per chunk.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from nextclick.arrow_steps import Columns, map_batches, map_groups
from nextclick.llm.tape import CODE_BYTES, EncodedCorpus, pack, unpack_all
from nextclick.llm.tasks import iter_text_chunks
from nextclick.llm.words import (
    flatten_lists,
    build_list_array,
    counts_to_parent_indices,
    ranges,
    rolling_hashes,
)

# A posting packs 37 hash bits followed by the offset within the segment. The remaining hash bits
# select the bucket.
_POSITION_BITS = 19
_POSTING_BYTES = 7
_POSITION_BYTES = 3
_BUCKET_BITS = 64 - 8 * _POSTING_BYTES + _POSITION_BITS
_POSITION_MASK = (1 << _POSITION_BITS) - 1

_BUCKET_WORDS = 1_000_000
_BUCKETS_PER_TASK = 3

_MESSAGE_FIELDS = {
    "segment": "bigint",
    "bucket": "bigint",
    "postings": "binary",
    "places": "binary",
    "firsts": "binary",
    "latests": "binary",
    "starts": "array<bigint>",
}
_MESSAGE_SCHEMA = ", ".join(map(" ".join, _MESSAGE_FIELDS.items()))


def matching_runs(tape: EncodedCorpus, width: int, loop_words: int) -> DataFrame:
    """Return rows of a text's ``start`` and its ``runs`` of at least ``width`` words seen earlier.

    Each run is a flattened (position, source position, length in words) triple. A k-mer whose
    previous occurrence is fewer than ``loop_words`` words back is matched only to that occurrence,
    so periodic text produces a single run.
    """
    n_cores = tape.texts.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(n_cores, math.ceil(tape.length / _BUCKET_WORDS / _BUCKETS_PER_TASK))
    position_bytes = tape.length.bit_length() // 8 + 1
    seed_join = _SeedJoin(
        width, loop_words, n_tasks * _BUCKETS_PER_TASK, position_bytes
    )
    requests = map_batches(
        tape.texts.selectExpr("start", "codes AS text"), seed_join.ask, _MESSAGE_SCHEMA
    )
    buckets = requests.repartition(n_tasks, "bucket").groupBy("bucket")
    responses = map_groups(buckets, seed_join.answer, _MESSAGE_SCHEMA).repartition(
        n_tasks, "segment"
    )
    return map_groups(
        responses.groupBy("segment"), seed_join.fuse, "start bigint, runs array<bigint>"
    )


@dataclass(frozen=True)
class _SeedJoin:
    """The three stages of the join.

    ``ask`` emits postings, ``answer`` matches them within a bucket, and ``fuse`` merges the matches
    into runs. A response maps segment offsets (``places``) to the corpus positions of their first
    (``firsts``) and most recent (``latests``) earlier occurrences.
    """

    width: int
    loop_words: int
    n_buckets: int
    position_bytes: int

    def ask(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches):
            codes, counts = unpack_all(chunk["text"], CODE_BYTES)
            starts = chunk["start"].to_numpy()
            n_seeds = np.maximum(counts - self.width + 1, 0)
            hashes = rolling_hashes(codes.view(np.uint64), self.width)
            hashes = hashes[ranges(counts.cumsum() - counts, n_seeds)]
            positions = ranges(starts, n_seeds)
            segments = positions >> _POSITION_BITS
            for segment in np.unique(segments[_is_group_start(segments)]):
                in_segment = segments == segment
                segment_start = segment << _POSITION_BITS
                text_starts = starts[
                    (starts <= segment_start + _POSITION_MASK)
                    & (starts + counts > segment_start)
                ]
                yield from self._questions(
                    segment, positions[in_segment], hashes[in_segment], text_starts
                )

    def _questions(
        self,
        segment: int,
        positions: np.ndarray,
        hashes: np.ndarray,
        text_starts: np.ndarray,
    ) -> Iterator[Columns]:
        """Yield the chunk's local matches in a pass-through bucket, then each bucket's postings."""
        segment_start = segment << _POSITION_BITS
        hash_by_offset = np.zeros(_POSITION_MASK + 1, np.int64)
        hash_by_offset[positions - segment_start] = hashes.view(np.int64)
        keys = np.sort(
            hashes.view(np.int64) & ~_POSITION_MASK | positions - segment_start
        )
        offsets = keys & _POSITION_MASK
        is_first = _is_group_start(keys >> _POSITION_BITS)
        repeat_idx, first_idx = _pair_with_group_starts(is_first)
        matches = (
            offsets[repeat_idx],
            segment_start + offsets[first_idx],
            segment_start + offsets[repeat_idx - 1],
        )
        local_response = self._answers(*matches, [len(repeat_idx)]) | {
            "starts": build_list_array(text_starts, [len(text_starts)])
        }
        yield _build_messages([segment], bucket=[-1 - segment], **local_response)

        sent_offsets = offsets[is_first | np.roll(is_first, -1)]
        buckets = (
            hash_by_offset[sent_offsets] & (1 << _BUCKET_BITS) - 1
        ) * self.n_buckets >> _BUCKET_BITS
        keys = np.sort(buckets << _POSITION_BITS | sent_offsets)
        sent_offsets = keys & _POSITION_MASK
        bucket_starts = np.flatnonzero(_is_group_start(keys >> _POSITION_BITS))
        postings = (
            hash_by_offset[sent_offsets] >> _BUCKET_BITS << _POSITION_BITS
            | sent_offsets
        )
        postings = pack(
            postings, _POSTING_BYTES, np.diff(bucket_starts, append=len(keys))
        )
        buckets = keys[bucket_starts] >> _POSITION_BITS
        yield _build_messages(
            np.full(len(buckets), segment), bucket=buckets, postings=postings
        )

    def answer(self, bucket: pa.Table) -> Columns:
        if bucket["bucket"][0].as_py() < 0:
            return dict(zip(bucket.column_names, bucket.columns))
        postings, counts = unpack_all(
            bucket["postings"].combine_chunks(), _POSTING_BYTES
        )
        order = np.argsort(postings)
        is_first = _is_group_start(postings[order] >> _POSITION_BITS)
        order = order[~(is_first & np.roll(is_first, -1))]
        segments = bucket["segment"].to_numpy()
        request_rows = counts_to_parent_indices(counts)[order]
        postings = postings[order]
        positions = segments[request_rows] << _POSITION_BITS | postings & _POSITION_MASK
        order = np.lexsort((positions, postings >> _POSITION_BITS))
        request_rows = request_rows[order]
        positions = positions[order]

        repeat_idx, first_idx = _pair_with_group_starts(
            _is_group_start(postings >> _POSITION_BITS)
        )
        request_order = np.argsort(request_rows[repeat_idx])
        repeat_idx = repeat_idx[request_order]
        first_idx = first_idx[request_order]
        matched_rows, counts = np.unique(request_rows[repeat_idx], return_counts=True)
        matches = (
            positions[repeat_idx] & _POSITION_MASK,
            positions[first_idx],
            positions[repeat_idx - 1],
        )
        return _build_messages(
            segments[matched_rows], **self._answers(*matches, counts)
        )

    def _answers(
        self,
        offsets: np.ndarray,
        first_pos: np.ndarray,
        latest_pos: np.ndarray,
        counts: np.ndarray,
    ) -> dict[str, pa.Array]:
        return {
            "places": pack(offsets, _POSITION_BYTES, counts),
            "firsts": pack(first_pos, self.position_bytes, counts),
            "latests": pack(latest_pos, self.position_bytes, counts),
        }

    def fuse(self, responses: pa.Table) -> Columns:
        segment_start = responses["segment"][0].as_py() << _POSITION_BITS
        is_local = responses["starts"].is_valid()
        first_by_offset, latest_by_offset = np.tile(
            segment_start + np.arange(_POSITION_MASK + 1), (2, 1)
        )
        offsets, first_pos, latest_pos = self._links(
            responses.filter(pc.invert(is_local))
        )
        first_by_offset[offsets], latest_by_offset[offsets] = first_pos, latest_pos
        # Buckets saw only each chunk's first and last occurrence, and chunks saw only their own
        # k-mers, so resolve the local matches through the bucket results.
        offsets, first_pos, latest_pos = self._links(responses.filter(is_local))
        first_by_offset[offsets], latest_by_offset[offsets] = (
            first_by_offset[first_pos - segment_start],
            latest_pos,
        )

        (offsets,) = np.nonzero(
            latest_by_offset < segment_start + np.arange(_POSITION_MASK + 1)
        )
        positions = segment_start + offsets
        first_pos = first_by_offset[offsets]
        latest_pos = latest_by_offset[offsets]
        first_pos = np.where(
            positions - latest_pos < self.loop_words, latest_pos, first_pos
        )
        runs = np.vstack(
            [self._runs(positions, first_pos), self._runs(positions, latest_pos)]
        )
        runs = runs[np.lexsort(runs.T[::-1])]
        runs = runs[
            _is_group_start(runs[:, 0])
            | _is_group_start(runs[:, 1])
            | _is_group_start(runs[:, 2])
        ]
        text_starts = np.unique(flatten_lists(responses["starts"])[0])
        parent_indices = np.searchsorted(text_starts, runs[:, 0], "right") - 1
        text_indices, counts = np.unique(parent_indices, return_counts=True)
        return {
            "start": text_starts[text_indices],
            "runs": build_list_array(runs.ravel(), 3 * counts),
        }

    def _links(self, responses: pa.Table) -> list[np.ndarray]:
        byte_sizes = {"places": _POSITION_BYTES} | dict.fromkeys(
            ["firsts", "latests"], self.position_bytes
        )
        return [
            unpack_all(responses[name].combine_chunks(), size)[0]
            for name, size in byte_sizes.items()
        ]

    def _runs(self, positions: np.ndarray, source_positions: np.ndarray) -> np.ndarray:
        indices = np.arange(len(positions))
        (run_starts,) = np.nonzero(
            _is_group_start(positions - indices)
            | _is_group_start(source_positions - indices)
        )
        n_words = np.diff(run_starts, append=len(positions)) + self.width - 1
        return np.column_stack(
            [positions[run_starts], source_positions[run_starts], n_words]
        )


def _build_messages(segments: np.ndarray, **columns: object) -> Columns:
    return (
        dict.fromkeys(_MESSAGE_FIELDS, [None] * len(segments))
        | columns
        | {"segment": segments}
    )


def _is_group_start(values: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first value and each value that differs from the previous one."""
    return np.append(True, values[1:] != values[:-1])[: len(values)]


def _pair_with_group_starts(is_first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of entries that aren't first in their group, and each one's group start."""
    repeat_idx = np.flatnonzero(~is_first)
    return (
        repeat_idx,
        np.flatnonzero(is_first)[repeat_idx - np.arange(len(repeat_idx)) - 1],
    )

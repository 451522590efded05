"""Build per-document shingle sets, keeping only shingles that also occur in another document.

Most shingles in a corpus occur once and affect similarity only through the set size. To find the
shared ones without shuffling any text, each chunk of documents hash-partitions its distinct
shingles into buckets, and each bucket reports which of them came from multiple chunks. Even a
shingle that occurs in every document is sent to its bucket only once per chunk.

A posting is a 64-bit integer with the shingle hash in the high bits and the document's row index
within its chunk (its slot) in the low bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from nextclick.arrow_steps import Columns, map_batches, map_groups
from nextclick.llm.documents import ROW_KEY
from nextclick.llm.tasks import CHUNK_ROWS, iter_text_chunks
from nextclick.llm.words import (
    flatten_lists,
    build_list_array,
    lower_words,
    counts_to_parent_indices,
    ranges,
    mix_hash64,
    rolling_hashes,
)

# Target amount of source text per shingle bucket, and target number of buckets per task.
BUCKET_TEXT_BYTES = 6 * 1024 * 1024
BUCKETS_PER_TASK = 4

_SLOT_BITS = (CHUNK_ROWS - 1).bit_length()
_CHUNKS_PER_TASK = 1 << 20

_SET_FIELDS = "doc_id: bigint, text_hash: bigint, set_key: binary, size: bigint"
_MESSAGE_SCHEMA = (
    f"chunk bigint, postings array<bigint>, sets array<struct<{_SET_FIELDS}>>"
)
_RESULT_SCHEMA = (
    f"{_SET_FIELDS.replace(':', '')}, row_no bigint, kin bigint, shared array<bigint>"
)


def build_shingle_sets(texts: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return each row's ``ROW_KEY``, a unique ``row_no``, and its set's ``size`` and ``set_key``.

    Sets with enough shared shingles to reach ``threshold`` also get ``shared``, those shingles
    ordered rarest first, and ``kin``, a MinHash that usually matches for very similar sets. For all
    other sets ``kin`` is null. Row order must be deterministic across task retries, as it is for
    materialized tables and row-wise transformations of them.
    """
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_cores = texts.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(8 * n_cores, math.ceil(n_bytes / BUCKET_TEXT_BYTES))
    n_tasks = math.ceil(n_buckets / BUCKETS_PER_TASK)

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        first_chunk_id = TaskContext.get().partitionId() * _CHUNKS_PER_TASK
        for chunk_id, chunk in enumerate(iter_text_chunks(batches), first_chunk_id):
            yield from _questions(chunk_id, chunk, width, n_buckets)

    requests = map_batches(texts, emit_requests, f"{_MESSAGE_SCHEMA}, bucket bigint")
    buckets = requests.repartition(n_tasks, "bucket").groupBy("bucket")
    responses = map_groups(
        buckets, _find_shared_postings, f"{_MESSAGE_SCHEMA}, spread array<int>"
    )
    chunks = responses.repartition(n_tasks, "chunk").groupBy("chunk")
    return map_groups(chunks, partial(_assemble_sets, threshold), _RESULT_SCHEMA)


def prefix_lengths(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return prefix filter lengths: sets that reach ``threshold`` have overlapping prefixes."""
    return (
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
        + 1
    )


def _build_postings(texts: pa.Array, width: int) -> np.ndarray:
    """Return sorted, distinct postings. Texts are zero-padded so a short one forms one shingle."""
    words = lower_words(texts)
    offsets = words.bounds[:-1] + width * np.arange(len(texts))
    padded = np.zeros(len(words.starts) + width * len(texts), np.uint64)
    padded[ranges(offsets, words.counts)] = words.hashes()
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    hashes = rolling_hashes(padded, width)[ranges(offsets, counts)].view(np.int64)
    postings = np.sort(
        hashes >> _SLOT_BITS << _SLOT_BITS | counts_to_parent_indices(counts)
    )
    return postings[_is_run_start(postings)]


def _is_run_start(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]


def _questions(
    chunk_id: int, chunk: pa.RecordBatch, width: int, n_buckets: int
) -> Iterator[Columns]:
    """Yield one posting per distinct shingle, grouped by bucket, then the chunk's metadata row.

    The metadata row goes to a dedicated bucket. It carries the set metadata and the postings of
    shingles shared within the chunk.
    """
    postings = _build_postings(chunk["text"], width)
    shingles = postings >> _SLOT_BITS
    slots = postings & (1 << _SLOT_BITS) - 1
    is_first = _is_run_start(shingles)
    bucket_width = (1 << 64 - _SLOT_BITS) // n_buckets
    buckets, counts = np.unique(shingles[is_first] // bucket_width, return_counts=True)
    yield {
        "chunk": np.full(len(buckets), chunk_id),
        "bucket": buckets,
        "postings": build_list_array(postings[is_first], counts),
        "sets": [None] * len(buckets),
    }

    set_keys = np.zeros((2, len(chunk)), np.uint64)
    np.add.at(set_keys[0], slots, shingles.view(np.uint64))
    np.add.at(set_keys[1], slots, mix_hash64(shingles.view(np.uint64)))
    sets = pa.StructArray.from_arrays(
        [
            *(chunk[name] for name in ROW_KEY),
            [key.tobytes() for key in set_keys.T],
            np.bincount(slots, minlength=len(chunk)),
        ],
        [*ROW_KEY, "set_key", "size"],
    )
    shared_in_chunk = postings[~(is_first & np.roll(is_first, -1))]
    yield {
        "chunk": [chunk_id],
        "bucket": [n_buckets + chunk_id],
        "postings": build_list_array(shared_in_chunk, [len(shared_in_chunk)]),
        "sets": build_list_array(sets, [len(sets)]),
    }


def _find_shared_postings(bucket: pa.Table) -> Columns:
    """Return the postings whose shingle occurs more than once in the bucket, with its frequency."""
    postings, counts = flatten_lists(bucket["postings"])
    _, codes, frequencies = np.unique(
        postings >> _SLOT_BITS, return_inverse=True, return_counts=True
    )
    shared_indices = np.flatnonzero(frequencies[codes] > 1)
    counts = np.bincount(
        counts_to_parent_indices(counts)[shared_indices], minlength=len(bucket)
    )
    keep_mask = pc.or_(counts > 0, bucket["sets"].is_valid().combine_chunks())
    return {
        "chunk": bucket["chunk"].filter(keep_mask),
        "postings": build_list_array(postings[shared_indices], counts).filter(
            keep_mask
        ),
        "spread": build_list_array(frequencies[codes[shared_indices]], counts).filter(
            keep_mask
        ),
        "sets": bucket["sets"].filter(keep_mask),
    }


def _assemble_sets(threshold: Fraction, answers: pa.Table) -> Columns:
    """Combine all bucket responses for one chunk into one row per document."""
    sets = pc.list_flatten(answers["sets"]).combine_chunks()
    sizes = sets.field("size").to_numpy()
    postings, counts = flatten_lists(answers["postings"])
    is_local = np.repeat(answers["sets"].is_valid().to_numpy(), counts)
    shingles, codes = np.unique(postings >> _SLOT_BITS, return_inverse=True)
    n_chunks = np.ones(len(shingles), np.int32)
    n_chunks[codes[~is_local]] = flatten_lists(answers["spread"])[0][~is_local]

    postings, first_indices = np.unique(postings, return_index=True)
    codes = codes[first_indices]
    slots = postings & (1 << _SLOT_BITS) - 1
    n_shared = np.bincount(slots, minlength=len(sets))
    prefix_sizes = prefix_lengths(sizes, threshold)
    n_shared[sizes - n_shared >= prefix_sizes] = 0
    order = np.lexsort((n_chunks[codes], slots))
    shared = shingles[codes[order[n_shared[slots[order]] > 0]]]

    # Shingles from edits sort first and boilerplate last, so take the MinHash from the middle.
    slots = counts_to_parent_indices(n_shared)
    positions = ranges(sizes - n_shared, n_shared)
    ends = np.maximum(prefix_sizes, 2 * sizes // 3)
    in_middle = (positions >= prefix_sizes[slots] - 1) & (positions < ends[slots])
    minhash = np.full(len(sets), np.iinfo(np.int64).max)
    np.minimum.at(
        minhash,
        slots[in_middle],
        mix_hash64(shared[in_middle].view(np.uint64)).view(np.int64),
    )
    return {
        **{field.name: sets.field(field.name) for field in sets.type},
        "row_no": answers["chunk"][0].as_py() * CHUNK_ROWS + np.arange(len(sets)),
        "kin": pa.array(minhash, mask=n_shared == 0),
        "shared": build_list_array(shared, n_shared),
    }

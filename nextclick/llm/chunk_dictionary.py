"""Build a chunk dictionary from a corpus by prefix-free parsing, and count phrases from it.

A window of words is a trigger if its hash is divisible by the mean chunk length. A chunk runs from
the start of one trigger to the end of the next, so adjacent chunks overlap by one window, and a
passage is split the same way wherever it occurs (Boucher et al., 2019). Duplicate passages and
boilerplate are therefore stored and processed only once.

Chunk text is normalised to a space between the words of a segment and a full stop between segments.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, xxhash64, zeroifnull

from nextclick.arrow_steps import Columns, map_groups
from nextclick.llm.key_filter import BloomFilter
from nextclick.llm.tasks import map_texts, store_result
from nextclick.llm.words import (
    WordSpans,
    counts_to_offsets,
    byte_class,
    slice_bytes,
    flatten_lists,
    build_list_array,
    lower_words,
    mix_hash64,
    split_words,
    rolling_hashes,
)
from nextclick.operators.joins import choose_partition_count

# Segment delimiters. Phrases never span these characters.
_BREAKS = byte_class(rb"[.,;:!?\x0A-\x0D]")
_WORD_BYTES = ~_BREAKS & byte_class(rb"[^\x20\x09]")
_SPACE, _STOP = b" ."

# A bucket holds the keys of at most roughly this many words. Hot keys appear only once per batch.
_BUCKET_WORDS = 2_000_000
_POSTINGS = "bucket bigint, keys array<bigint>, counts array<bigint>"


def parse_chunks(texts: DataFrame, window: int, mean_words: int) -> DataFrame:
    """Return the distinct chunks per ``group``, with their ``text``, ``n_own`` and ``frequency``.

    A phrase of up to ``window + 1`` words that starts in a chunk's first ``n_own`` words is fully
    contained in that chunk. The remaining words are the overlap, which the next chunk owns.
    """
    terminated = texts.select("group", concat("text", lit(".")).alias("text"))
    schema = "group string, text binary, n_own int"
    chunks = map_texts(
        terminated, partial(_split_into_chunks, window, mean_words), schema
    )
    return chunks.groupBy("group", "text", "n_own").agg(count("*").alias("frequency"))


def count_words(dictionary: DataFrame) -> DataFrame:
    """Return the word count ``n`` of the dictionary's source texts, per ``group``."""
    return dictionary.groupBy("group").agg(
        F.sum(col("n_own") * col("frequency")).alias("n")
    )


def frequent_phrases(
    dictionary: DataFrame, max_words: int, min_count: int
) -> list[DataFrame]:
    """Materialize each ``group``'s frequent ``phrase``s, one table per length up to ``max_words``.

    The ``count`` is exact. Phrases whose two longest subphrases are frequent are first counted by
    hash, and only those with a frequent hash are shuffled as text. Hashes are looked up in Bloom
    filters of bounded size. An overfull filter gives more false positives but no false negatives.
    """
    spark = dictionary.sparkSession
    chunks = dictionary.withColumn("group_key", xxhash64("group"))
    (n_words,) = dictionary.agg(zeroifnull(F.sum("n_own"))).first()
    n_buckets = choose_partition_count(spark, n_words, _BUCKET_WORDS)
    schema = "group string, phrase binary, count bigint"

    def count_frequent_phrases(
        width: int, known: Broadcast[BloomFilter] | None
    ) -> DataFrame:
        partial_counts = map_texts(
            chunks, partial(_count_phrases, width, known), schema
        )
        totals = partial_counts.groupBy("group", "phrase").agg(
            F.sum("count").alias("count")
        )
        return totals.filter(col("count") >= min_count)

    def find_frequent_keys(width: int, shorter: Broadcast[BloomFilter]) -> DataFrame:
        postings = map_texts(
            chunks, partial(_build_postings, width, shorter, n_buckets), _POSTINGS
        )
        buckets = postings.repartition(n_buckets, "bucket").groupBy("bucket")
        return map_groups(buckets, partial(_frequent_keys, min_count), "key bigint")

    tables = [store_result(spark, "phrases", partial(count_frequent_phrases, 1, None))]
    known = spark.sparkContext.broadcast(_build_key_filter(tables[0]))
    for width in range(2, max_words + 1):
        keys = store_result(
            spark, "phrase-keys", partial(find_frequent_keys, width, known)
        )
        known.destroy()
        known = spark.sparkContext.broadcast(BloomFilter.of(keys, keys.count()))
        tables.append(
            store_result(
                spark, "phrases", partial(count_frequent_phrases, width, known)
            )
        )
    known.destroy()
    return tables


def _split_into_chunks(window: int, mean_words: int, texts: pa.RecordBatch) -> Columns:
    words = lower_words(texts["text"], _WORD_BYTES)
    positions, hashes = words.windows(window)
    triggers = positions[hashes % np.uint64(mean_words) == 0]
    starts = np.union1d(triggers, words.bounds[:-1][words.counts > 0])
    rows = words.rows[starts]
    owned_ends = np.append(starts, len(words.starts))[1:]
    ends = np.minimum(owned_ends + window, words.bounds[rows + 1])
    data, offsets = _normalise_separators(words)
    return {
        "group": texts["group"].take(rows),
        "text": slice_bytes(data, offsets[starts], offsets[ends] - 1),
        "n_own": owned_ends - starts,
    }


def _normalise_separators(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes with one space or full stop after each word, and the new word offsets."""
    keep_mask = _WORD_BYTES[words.data]
    breaks = np.flatnonzero(_BREAKS[words.data])
    follows_break = np.zeros(len(words.starts) + 1, bool)
    follows_break[np.searchsorted(words.starts, breaks)] = True
    keep_mask[words.ends] = True
    data = words.data[keep_mask]
    offsets = counts_to_offsets(words.ends - words.starts + 1)
    data[offsets[1:] - 1] = np.where(follows_break[1:], _STOP, _SPACE)
    return data, offsets


def _owned_phrase_starts(
    width: int, chunks: pa.RecordBatch
) -> tuple[WordSpans, np.ndarray]:
    """Return the chunks' words and the start indices of the ``width``-word phrases they own."""
    words = split_words(chunks["text"], _WORD_BYTES)
    n_own = np.minimum(chunks["n_own"].to_numpy(), words.counts - width + 1)
    is_start = np.arange(len(words.starts)) < (words.bounds[:-1] + n_own)[words.rows]
    segment_continues = words.data[words.starts[1:] - 1] != _STOP
    for shift in range(width - 1):
        is_start[: len(segment_continues[shift:])] &= segment_continues[shift:]
    return words, np.flatnonzero(is_start)


def _build_postings(
    width: int, shorter: Broadcast[BloomFilter], n_buckets: int, chunks: pa.RecordBatch
) -> Columns:
    """Bucket the keys and counts of phrases whose two longest subphrases may be frequent."""
    words, starts = _owned_phrase_starts(width, chunks)
    subphrase_keys, phrase_keys = _keys(words, chunks["group_key"], width - 1, width)
    starts = starts[shorter.value.holds(subphrase_keys[starts])]
    starts = starts[shorter.value.holds(subphrase_keys[starts + 1])]
    keys, counts = _sum_by_key(
        phrase_keys[starts], chunks["frequency"].to_numpy()[words.rows[starts]]
    )
    high_bits = (keys >> np.uint64(32)).view(np.int64)
    buckets, sizes = np.unique(high_bits * n_buckets >> 32, return_counts=True)
    list_arrays = build_list_array(keys.view(np.int64), sizes), build_list_array(
        counts, sizes
    )
    return dict(zip(("bucket", "keys", "counts"), (buckets, *list_arrays)))


def _frequent_keys(min_count: int, bucket: pa.Table) -> Columns:
    keys, counts = _sum_by_key(
        *(flatten_lists(bucket[name])[0] for name in ("keys", "counts"))
    )
    return {"key": keys[counts >= min_count]}


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and the total count for each."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[starts], np.add.reduceat(counts[order], starts)


def _count_phrases(
    width: int, known: Broadcast[BloomFilter] | None, chunks: pa.RecordBatch
) -> Columns:
    """Count the ``width``-word phrases that the chunks own, weighted by chunk frequency."""
    words, starts = _owned_phrase_starts(width, chunks)
    if known:
        (keys,) = _keys(words, chunks["group_key"], width)
        starts = starts[known.value.holds(keys[starts])]

    rows = words.rows[starts]
    groups = pc.dictionary_encode(chunks["group"])
    occurrences = {
        "group": groups.indices.take(rows),
        "phrase": slice_bytes(
            words.data, words.starts[starts], words.ends[starts + width - 1]
        ),
        "count": chunks["frequency"].take(rows),
    }
    sums = (
        pa.table(occurrences)
        .group_by(["group", "phrase"], False)
        .aggregate([("count", "sum")])
    )
    sums = {name: sums[name].combine_chunks() for name in sums.column_names}
    return sums | {
        "group": groups.dictionary.take(sums["group"]),
        "count": sums["count_sum"],
    }


def _keys(words: WordSpans, group_keys: pa.Array, *widths: int) -> list[np.ndarray]:
    """For each width, hash the n-gram starting at each word together with its group key."""
    hashes = words.hashes()
    group_hashes = mix_hash64(group_keys.to_numpy().view(np.uint64))[words.rows]
    return [rolling_hashes(hashes, width) ^ group_hashes for width in widths]


def _build_key_filter(phrases: DataFrame) -> BloomFilter:
    """Build a Bloom filter over the keys of single-word phrases."""

    def compute_keys(batch: pa.RecordBatch) -> Columns:
        (word_keys,) = _keys(
            split_words(batch["text"], _WORD_BYTES), batch["group_key"], 1
        )
        return {"key": word_keys.view(np.int64)}

    texts = phrases.select(
        col("phrase").alias("text"), xxhash64("group").alias("group_key")
    )
    return BloomFilter.of(map_texts(texts, compute_keys, "key bigint"), phrases.count())

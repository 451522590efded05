"""Find document passages that also appear in a benchmark's questions or answers."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_sort,
    array_union,
    coalesce,
    col,
    concat_ws,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_count,
    size,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from nextclick.arrow_steps import Columns
from nextclick.llm.documents import (
    ROW_KEY,
    remove_spans,
    select_keyed_texts,
    drop_reported_rows,
)
from nextclick.llm.tasks import map_texts, store_result
from nextclick.llm.word_automaton import AhoCorasickAutomaton
from nextclick.llm.words import (
    ALPHANUMERIC,
    lower_words,
    merge_spans,
    counts_to_parent_indices,
    ranges,
)
from nextclick.operators.joins import join_lookup
from nextclick.scratch import materialize

WINDOW_WORDS = 10

# Maximum size broadcast to each Python worker. Fits about 20 MB of questions and answers.
MAX_AUTOMATON_BYTES = 512 * 1024 * 1024

_STATE_BYTES = 13
_WINDOW_BYTES = 12
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_SPANS = "array<struct<first_word: int, end_word: int, start: int, end: int>>"
_HITS = f"doc_id bigint, text_hash bigint, n_words bigint, item_ids array<string>, spans {_SPANS}"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    max_automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Scan each document in one pass for all of a benchmark's n-grams of ``window`` words.

    ``benchmark`` has an ``item_id`` and the text ``fields``, such as question and answer. A field
    with fewer words is treated as a single n-gram. Words are runs of digits, letters and non-ASCII
    characters, with ASCII letters lowercased. All n-grams are compiled into one Aho-Corasick
    automaton over word ids. Its size is estimated first, and a benchmark that would exceed
    ``max_automaton_bytes`` is split into shards that are scanned in turn, with the same result.

    Returns one row per document with its ``ROW_KEY``, ``n_words``, ``n_hit`` (words covered by any
    matched n-gram), ``item_ids`` (distinct, sorted as strings) and the matched ``spans``. A span
    covers words ``[first_word, end_word)`` and code points ``[start, end)`` of the original text.

    Null and empty texts have no words in either input, and long texts are never truncated. An item
    with a null id still matches but isn't listed. Duplicate items count once, and duplicate
    documents each get a row. Extra columns are ignored. An empty benchmark matches nothing, and an
    empty ``documents`` gives empty output.
    """
    if window < 1:
        raise ValueError(f"window must be at least 1, not {window}")
    texts = select_keyed_texts(documents)
    field_text = explode(array(*[col(name).cast("string") for name in fields])).alias(
        "text"
    )
    items = benchmark.select(col("item_id").cast("string"), field_text).dropna(
        subset="text"
    )
    items = items.distinct()
    n_words = regexp_count("text", lit(_WORD)).cast("bigint")
    item_bytes = octet_length(concat_ws("", "item_id", "text"))
    bytes_per_word = window * _STATE_BYTES + _WINDOW_BYTES
    (n_bytes,) = items.agg(F.sum(n_words * bytes_per_word + item_bytes)).first()
    n_shards = math.ceil((n_bytes or 1) / max_automaton_bytes)

    def scan_shard(shard: int) -> DataFrame:
        in_shard = pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard
        return _scan(texts, items.filter(in_shard).toArrow(), window)

    def build() -> DataFrame:
        hits = reduce(_merge_hits, map(scan_shard, range(n_shards)))
        n_hit = aggregate(
            "spans", lit(0), lambda acc, span: acc + span.end_word - span.first_word
        )
        return hits.withColumn("n_hit", n_hit.cast("bigint"))

    return store_result(documents.sparkSession, "contamination", build)


def drop_contaminated(documents: DataFrame, report: DataFrame) -> DataFrame:
    """Return the documents in which :func:`find_contamination` found no matches."""
    return drop_reported_rows(documents, report.filter("n_hit > 0"))


def remove_contaminated_spans(documents: DataFrame, report: DataFrame) -> DataFrame:
    """Return all documents, with the spans matched by :func:`find_contamination` removed."""
    return remove_spans(
        documents, report.filter("n_hit > 0").dropDuplicates(list(ROW_KEY))
    )


class WindowMatcher:
    """Matches texts against the normalised n-grams of benchmark items using Aho-Corasick."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words = lower_words(items["text"].combine_chunks(), ALPHANUMERIC)
        codes, self._vocabulary = words.encode()
        self._item_ids = items["item_id"].combine_chunks()
        self._widths = np.minimum(words.counts, window)
        n_windows = np.where(words.counts > 0, words.counts - self._widths + 1, 0)
        starts = ranges(words.bounds[:-1], n_windows)
        rows = counts_to_parent_indices(n_windows)
        self._automaton, states = AhoCorasickAutomaton.build(
            codes + 1, starts, self._widths[rows]
        )
        self._endings = np.unique(states << 32 | rows)

    def match(self, texts: pa.Array) -> Columns:
        """Return the ``n_words``, matched ``item_ids`` and matched ``spans`` of each text."""
        words = lower_words(texts, ALPHANUMERIC)
        codes, distinct_words = words.encode()
        word_ids = (
            pc.index_in(distinct_words, self._vocabulary).fill_null(-1).to_numpy() + 1
        )
        # Insert an out-of-vocabulary id before each text so that no match spans two texts.
        positions, states = self._automaton.scan(
            np.insert(word_ids[codes], words.bounds[:-1], 0)
        )
        text_offsets = words.bounds[:-1] + np.arange(len(texts))
        lower, upper = np.searchsorted(self._endings, [states << 32, states + 1 << 32])
        hits = np.column_stack([positions, lower, upper])[lower < upper]
        hits = hits[np.argsort(hits[:, 0])]
        rows = np.searchsorted(text_offsets, hits[:, 0]) - 1

        item_ids = [[]] * len(texts)
        spans = [[]] * len(texts)
        for row, start, count in zip(
            *np.unique(rows, return_index=True, return_counts=True)
        ):
            positions, lower, upper = hits[start : start + count].T
            ends = positions - text_offsets[row]
            widths = self._widths[self._endings[lower] & 0xFFFFFFFF]
            word_spans = merge_spans(list(zip((ends - widths).tolist(), ends.tolist())))
            spans[row] = [
                (*a, *b)
                for a, b in zip(word_spans, words.character_spans(row, word_spans))
            ]
            lower, upper = np.unique(lower), np.unique(upper)
            item_rows = np.unique(
                self._endings[ranges(lower, upper - lower)] & 0xFFFFFFFF
            )
            item_ids[row] = sorted(
                set(self._item_ids.take(item_rows).drop_null().to_pylist())
            )
        return {"n_words": words.counts, "item_ids": item_ids, "spans": spans}


def _scan(texts: DataFrame, items: pa.Table, window: int) -> DataFrame:
    matcher = texts.sparkSession.sparkContext.broadcast(WindowMatcher(items, window))

    def match_batch(batch: pa.RecordBatch) -> Columns:
        return {name: batch[name] for name in ROW_KEY} | matcher.value.match(
            batch["text"]
        )

    hits = materialize(map_texts(texts, match_batch, _HITS), "hits")
    matcher.destroy()
    return hits


def _merge_hits(hits: DataFrame, more: DataFrame) -> DataFrame:
    """Merge the hits from two scans of the same documents."""
    new_hits = more.filter(size("spans") > 0).dropDuplicates(list(ROW_KEY))
    new_hits = new_hits.select(*ROW_KEY, struct("item_ids", "spans").alias("more"))

    def sorted_union(name: str) -> Column:
        return array_sort(array_union(name, coalesce(f"more.{name}", array())))

    joined = join_lookup(
        hits.withColumn("key", struct(*ROW_KEY)),
        materialize(
            new_hits.select(struct(*ROW_KEY).alias("key"), "more"), "more-hits"
        ),
        "key",
        "left",
    )
    merged = joined.withColumns(
        {
            "item_ids": sorted_union("item_ids"),
            "spans": _merge_spans(sorted_union("spans")),
        }
    )
    return materialize(merged.select(*hits.columns), "hits")


def _merge_spans(sorted_spans: Column) -> Column:
    def add_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        merged_span = last.withField("end_word", greatest(last.end_word, span.end_word))
        merged_span = merged_span.withField("end", greatest(last.end, span.end))
        extended = array_append(F.slice(acc, 1, size(acc) - 1), merged_span)
        overlaps_or_adjacent = span.first_word <= last.end_word
        return when(overlaps_or_adjacent, extended).otherwise(array_append(acc, span))

    return aggregate(sorted_spans, array().cast(_SPANS), add_span)

"""Find passages that are exact or near duplicates of earlier text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    element_at,
    expr,
    flatten,
    floor,
    greatest,
    lit,
    row_number,
    struct,
    substring,
    zeroifnull,
)

from nextclick.arrow_steps import Columns, map_batches, transpose
from nextclick.llm.alignment import LocalAlignment, align
from nextclick.llm.chaining import find_gap_bounded_chains, group_nearby_runs
from nextclick.llm.documents import ROW_KEY, remove_spans, select_keyed_texts
from nextclick.llm.hidden_sources import DenseSeedSearch
from nextclick.llm.seed_join import matching_runs
from nextclick.llm.tape import CODE_BYTES, EncodedCorpus, unpack, hash_words
from nextclick.llm.tasks import broadcast_if_small, map_texts, store_result
from nextclick.llm.words import flatten_lists, lower_words, counts_to_parent_indices

_IDS = (*ROW_KEY, "source_doc_id")
_PLACES = ("start", "end", *LocalAlignment._fields)

# The dense seed search can return any number of sources per text, so their chains are aligned in
# batches of this size.
_CHAINS_PER_PART = 500


@dataclass(frozen=True)
class PassageConfig:
    """Thresholds and search parameters for repeated passage detection.

    Attributes:
        min_words: Minimum passage length in words. Shorter passages are ignored.
        min_identity: Minimum alignment identity, ``matches / (matches + edits)``.
        max_gap: Maximum number of words aligned between two seeds of a chain, or past either end.
    """

    min_words: int = 50
    min_identity: float = 0.8
    max_gap: int = 64

    def __post_init__(self) -> None:
        if not 0 < self.min_identity < 1:
            raise ValueError("min_identity must lie between 0 and 1")
        if self.seed_words > self.max_gap:
            raise ValueError("a seed must fit into max_gap")

    @property
    def edit_cost(self) -> float:
        """Penalty per edit, as the number of matching words needed to offset it."""
        return self.min_identity / (1 - self.min_identity)

    @property
    def seed_words(self) -> int:
        """Seed (exact-match k-mer) length: the fewest words that score more than one edit costs."""
        return min(int(self.edit_cost) + 1, self.min_words)

    @property
    def min_chain_words(self) -> int:
        """Minimum seed coverage for a chain to be aligned, since single seeds match by chance."""
        return min(2 * self.seed_words, self.min_words)


DEFAULT_PASSAGES = PassageConfig()


def find_repeated_passages(
    documents: DataFrame, rules: PassageConfig = DEFAULT_PASSAGES
) -> DataFrame:
    """Return one row per passage that also occurs in a lower-id document or earlier in its own.

    Uses seed-chain-extend. Every k-mer is a seed and is joined to its first and its most recent
    earlier occurrence, so a passage shared by n documents yields n - 1 rows rather than all pairs.
    The matches between two texts are chained, and the chains are aligned and extended. Passages
    nested in another passage of the same text are dropped.

    Every window of ``min_words`` words is also a seed, so all exact repeats of that length are
    covered. The source of an edited copy can be masked when fragments of it occur both before the
    source and between the source and the copy. To handle this, wherever seeds outside the detected
    passages span ``min_words`` and cover ``min_identity`` of that span, an exact join finds every
    earlier location with that much overlap. Copies with lower seed coverage are found only through
    the first and most recent occurrences of their seeds.

    The result has the document's ``ROW_KEY``, ``source_doc_id``, the code point range from
    ``start`` to ``end`` (exclusive), the fields of :class:`LocalAlignment`, and ``identity``. Words
    are split on ASCII whitespace and compared by hash, with A-Z lowercased. A periodic passage may
    overlap its own source.

    Null, empty and short texts yield no passages, and long texts are not truncated. Ties between
    sources go to the earliest. Rows with a null id are skipped. Rows with the same id are not
    compared with each other, and duplicate rows count once. Extra columns are ignored. Empty input
    produces empty output.
    """
    spark = documents.sparkSession
    texts = select_keyed_texts(documents).dropna(subset="doc_id")
    identity_percent = int(100 * rules.min_identity)
    dense_search = DenseSeedSearch(
        rules.seed_words, rules.min_words, rules.max_gap, identity_percent
    )

    def build() -> DataFrame:
        tape = EncodedCorpus.record(texts, gap=max(rules.max_gap, rules.min_words) + 1)
        short_runs, long_runs = (
            store_result(
                spark, "runs", partial(matching_runs, tape, width, rules.min_words)
            )
            for width in (rules.seed_words, rules.min_words)
        )
        runs = _group_runs_by_text(short_runs.union(long_runs))
        chains = store_result(
            spark, "chains", partial(_build_chains, tape, runs, rules)
        )
        passages = store_result(
            spark, "found", partial(_align_passages, texts, chains, lit(0), rules)
        )

        spans = flatten(collect_list(array("first_word", "end_word"))).alias("spans")
        text_starts = tape.texts.select("start", *ROW_KEY)
        covered_spans = (
            passages.drop("start")
            .join(text_starts, list(ROW_KEY))
            .groupBy("start")
            .agg(spans)
        )
        probes = dense_search.probes(
            tape, _group_runs_by_text(short_runs).join(covered_spans, "start", "left")
        )
        if probes.isEmpty():
            return passages
        runs = store_result(spark, "runs", partial(dense_search.runs, tape, probes))
        if runs.isEmpty():
            return passages
        chains = store_result(
            spark, "chains", partial(_build_chains, tape, runs, rules)
        )
        return _merge_additional_passages(passages, texts, chains, rules)

    return store_result(spark, "passages", build)


def remove_repeated_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """Return all documents with the repeated ``passages`` removed, keeping first occurrences."""
    spans = passages.groupBy(*ROW_KEY).agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    return remove_spans(documents, spans)


def _group_runs_by_text(runs: DataFrame) -> DataFrame:
    """Collect each text's runs into one row.

    A seed has at most two matches here, so the row and its chains are bounded by the text's length.
    """
    return runs.groupBy("start").agg(flatten(collect_list("runs")).alias("runs"))


def _align_passages(
    texts: DataFrame, chains: DataFrame, part: Column, rules: PassageConfig
) -> DataFrame:
    """Align each text's chains, batched by ``part``, and return each batch's non-nested passages."""
    fields = [f"{name} bigint" for name in _IDS] + [f"{name} int" for name in _PLACES]
    group_keys = [*ROW_KEY, "part"]
    chain_list = collect_list("chain").alias("chains")
    chain_batches = chains.withColumn("part", part).groupBy(group_keys).agg(chain_list)
    texts_with_chains = texts.join(
        chain_batches.hint("merge"), list(ROW_KEY)
    ).dropDuplicates(group_keys)
    passages = map_texts(
        texts_with_chains, partial(_extract_passages, rules), ", ".join(fields)
    )
    return passages.withColumn("identity", expr("n_equal / (n_equal + n_edits)"))


def _merge_additional_passages(
    passages: DataFrame, texts: DataFrame, chains: DataFrame, rules: PassageConfig
) -> DataFrame:
    """Union ``passages`` with those aligned from additional ``chains``, dropping nested ones."""
    text_keys = broadcast_if_small(chains.select(*ROW_KEY).distinct())
    text_window = Window.partitionBy(*ROW_KEY)
    part = floor(row_number().over(text_window.orderBy("chain")) / _CHAINS_PER_PART)
    additional = _align_passages(
        texts.join(text_keys, list(ROW_KEY), "left_semi"), chains, part, rules
    )
    ordered_window = text_window.orderBy(
        "first_word", desc("end_word"), "source_doc_id", *_PLACES
    )
    prev_max_end = F.max("end_word").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    combined = passages.union(additional).withColumn(
        "reached", zeroifnull(prev_max_end)
    )
    return combined.filter("end_word > reached").drop("reached")


def _build_chains(
    tape: EncodedCorpus, runs: DataFrame, rules: PassageConfig
) -> DataFrame:
    """Return one row per ``chain`` of a text, with the ``codes`` of the surrounding source words."""
    spark = runs.sparkSession
    keyed_runs = runs.join(tape.texts.select("start", *ROW_KEY), "start")
    schema = "doc_id bigint, text_hash bigint, start bigint, there bigint, runs array<bigint>"
    chained_runs = map_batches(
        keyed_runs, partial(map, partial(_chain_batch, rules)), schema
    )
    chains = tape.with_source(
        store_result(spark, "anchors", lambda: chained_runs), "there"
    )

    slice_start = greatest(col("there") - rules.max_gap, "source_start")
    slice_end = element_at("runs", -2) + element_at("runs", -1) + rules.max_gap
    byte_offset = (CODE_BYTES * (slice_start - col("source_start"))).cast("int")
    codes = substring(
        "codes", byte_offset + 1, CODE_BYTES * (slice_end - slice_start).cast("int")
    ).alias("codes")
    chain = struct(
        "start",
        "source_doc_id",
        "source_start",
        "runs",
        slice_start.alias("first"),
        codes,
    )
    valid_chains = chains.filter("doc_id != source_doc_id OR start = source_start")
    return valid_chains.select(*ROW_KEY, chain.alias("chain"))


def _chain_batch(rules: PassageConfig, texts: pa.RecordBatch) -> Columns:
    flat_runs, counts = flatten_lists(texts["runs"])
    runs = flat_runs.reshape(-1, 3)
    parent_indices = counts_to_parent_indices(counts // 3)
    run_groups = group_nearby_runs(
        runs, parent_indices, rules.max_gap, rules.min_chain_words
    )
    chains = (
        (row, chain[0][1], [value for run in chain for value in run])
        for row, group_runs in run_groups
        for chain in find_gap_bounded_chains(
            group_runs, rules.seed_words, rules.max_gap
        )
        if sum(n_words for *_, n_words in chain) >= rules.min_chain_words
    )
    columns = transpose(chains, "row", "there", "runs")
    row_indices = pa.array(columns["row"], pa.int64())
    return columns | {
        name: texts[name].take(row_indices) for name in (*ROW_KEY, "start")
    }


def _extract_passages(rules: PassageConfig, chunk: pa.RecordBatch) -> Columns:
    words, rows = lower_words(chunk["text"]), []
    codes_per_text = np.split(hash_words(words), words.bounds[1:-1])
    keys = zip(*(chunk[name].to_pylist() for name in ROW_KEY))
    for row, (key, codes, chains) in enumerate(
        zip(keys, codes_per_text, chunk["chains"].to_pylist())
    ):
        if alignments := _drop_nested_alignments(_align_chains(codes, chains, rules)):
            spans = words.character_spans(
                row, [alignment[:2] for alignment, _ in alignments]
            )
            for (alignment, source_doc_id), span in zip(alignments, spans):
                rows.append((*key, source_doc_id, *span, *alignment))
    return transpose(rows, *_IDS, *_PLACES)


def _align_chains(
    codes: np.ndarray, chains: list[dict[str, Any]], rules: PassageConfig
) -> Iterator[tuple[LocalAlignment, int]]:
    """Yield a text's alignments with their source document ids.

    Chains are processed by descending seed coverage. Any that lie inside an earlier alignment are
    skipped.
    """
    covered_until = np.zeros(len(codes), int)
    by_source = sorted(chains, key=lambda chain: (chain["runs"][1], chain["runs"]))
    for chain in sorted(by_source, key=lambda chain: -sum(chain["runs"][2::3])):
        runs, start = chain["runs"], chain["start"]
        if covered_until[runs[0] - start] < runs[-3] + runs[-1] - start:
            for alignment in _align_single_chain(codes, chain, rules):
                covered_slice = covered_until[alignment.first_word : alignment.end_word]
                np.maximum(covered_slice, alignment.end_word, out=covered_slice)
                yield alignment, chain["source_doc_id"]


def _align_single_chain(
    codes: np.ndarray, chain: dict[str, Any], rules: PassageConfig
) -> Iterator[LocalAlignment]:
    """Yield a chain's alignments of at least ``min_words``, with offsets into the full texts."""
    runs, text_start, source_slice_start = chain["runs"], chain["start"], chain["first"]
    slice_start = max(runs[0] - rules.max_gap, text_start)
    text = codes[
        slice_start - text_start : runs[-3] + runs[-1] + rules.max_gap - text_start
    ].tolist()
    source = unpack(chain["codes"], CODE_BYTES).tolist()
    runs = [
        (a - slice_start, b - source_slice_start, n)
        for a, b, n in zip(runs[::3], runs[1::3], runs[2::3])
    ]
    anchors = [
        (a + step, b + step) for a, b, n in runs for step in (0, n - rules.seed_words)
    ]
    alignments = align(
        text,
        source,
        anchors,
        rules.edit_cost,
        slice_start - source_slice_start,
        rules.min_words,
    )
    # When two runs overlap by a few words, the alignment can follow only one of them to its end.
    exact_matches = [
        LocalAlignment(a, a + n, b, b + n, n, 0)
        for a, b, n in runs
        if n >= rules.min_words and text[a : a + n] == source[b : b + n]
    ]
    text_offset = slice_start - text_start
    source_offset = source_slice_start - chain["source_start"]
    for a, b, c, d, *counts in [*alignments, *exact_matches]:
        yield LocalAlignment(
            text_offset + a,
            text_offset + b,
            source_offset + c,
            source_offset + d,
            *counts,
        )


def _drop_nested_alignments(
    alignments: Iterator[tuple[LocalAlignment, int]],
) -> list[tuple[LocalAlignment, int]]:
    """Drop alignments contained in another. For identical spans, keep the lowest source id."""
    outermost: list[tuple[LocalAlignment, int]] = []
    for candidate in sorted(
        alignments, key=lambda item: (item[0].first_word, -item[0].end_word, item[::-1])
    ):
        if not outermost or candidate[0].end_word > outermost[-1][0].end_word:
            outermost.append(candidate)
    return outermost

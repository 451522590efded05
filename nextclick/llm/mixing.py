"""Mix sources to target weights, where a document may belong to several sources."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_sort,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    from_json,
    get,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    rint,
    sequence,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from nextclick.arrow_steps import Columns, create_local_df, map_groups, transpose
from nextclick.config import SEED
from nextclick.functions.arrays import array_literal
from nextclick.llm.components import connected_components
from nextclick.llm.documents import text_or_empty, unpack, row_struct, word_count
from nextclick.llm.flow import solve_min_cost_flow
from nextclick.llm.offsets import with_offsets
from nextclick.llm.tasks import store_result
from nextclick.operators.joins import join_lookup
from nextclick.scratch import materialize

Source = str | None
Weights = Mapping[Source, float]

MAX_PATTERNS = 100_000


@dataclass(frozen=True)
class Mix:
    """The result of mixing sources: which documents are sampled, and how many times.

    Attributes:
        quotas: One row per ``source``, with its ``source_size``, ``target`` and ``routed`` amount.
            The routed amount is below the target only if sources compete for the same documents.
    """

    quotas: DataFrame
    _packed: DataFrame

    def decisions(self) -> DataFrame:
        """Return each document with ``size``, ``copies`` and ``taken_for`` (each copy's source)."""
        with_copies = self._packed.withColumn("copies", F.size("taken_for"))
        return unpack(with_copies, "size", "copies", "taken_for")

    def corpus(self) -> DataFrame:
        """Return the mixed corpus, with the original columns and one row per sampled copy."""
        return unpack(self._packed.select("row", explode("taken_for")))


def mix_sources(
    documents: DataFrame,
    weights: Weights | Sequence[float] | Callable[[list[Source]], Weights],
    budget: float = 1.0,
    max_repeats: int = 2,
    sources: Column | None = None,
    size: Column | None = None,
    seed: int = SEED,
    max_patterns: int = MAX_PATTERNS,
) -> Mix:
    """Sample documents, repeating them if needed, so that each source gets its share of the budget.

    Document sizes are aggregated by membership pattern (the set of a document's sources). A
    minimum-cost flow allocates each pattern's size to the source quotas while minimising repeats.
    Sources connected by shared documents form one flow network, and the networks are solved in
    parallel Spark tasks.

    Each pattern's documents are then ordered by a seeded hash and assigned to sources over one or
    more passes, with each share boundary accurate to within half a document. The boundaries become
    thresholds on the hash, so the text is never shuffled and results are deterministic.

    Args:
        weights: A mapping from source to weight, a sequence of weights assigned round-robin to the
            sorted sources, or a function of the sorted source names (which collects them to the
            driver). Sources without a weight get no quota.
        budget: Size of the mix, as a multiple of the total size of all documents.
        max_repeats: Maximum copies of a document. A source's shortfall is redistributed among the
            other sources.
        sources: An array of each document's sources. Defaults to the ``source`` column.
        size: Each document's size, such as its token count. Defaults to its word count.
        max_patterns: Maximum patterns per network; exceeding it raises an error. The number of
            networks is unlimited.

    Null is treated as a separate source and sorts last. Documents with a null or empty source array
    are never sampled. Null or empty text, or a null or negative size, counts as size 0, and long
    documents are never split. Rows with the same ID, text and sources get the same decision. Other
    columns pass through. Empty input produces empty output.
    """
    if budget < 0 or max_repeats < 1:
        raise ValueError(
            "budget must not be negative, and max_repeats must be at least 1"
        )
    spark = documents.sparkSession
    source_names = (array("source") if sources is None else sources).cast(
        "array<string>"
    )
    packed_df = documents.select(
        row_struct(),
        to_json(array_sort(array_distinct(coalesce(source_names, array())))).alias(
            "pattern"
        ),
        greatest(word_count() if size is None else size, lit(0))
        .cast("bigint")
        .alias("size"),
        xxhash64(lit(seed), "doc_id", text_or_empty()).alias("draw"),
    )
    doc_metadata = materialize(packed_df.drop("row"), "units")
    pattern_sizes = doc_metadata.groupBy("pattern").agg(F.sum("size").alias("size"))
    parsed_patterns = pattern_sizes.select(
        "pattern", from_json("pattern", "array<string>").alias("names"), "size"
    )
    patterns = materialize(parsed_patterns, "patterns")
    total_budget = Fraction(budget) * (patterns.agg(F.sum("size")).first()[0] or 0)
    weighted_sources = materialize(
        _with_weights(_sum_per_source(patterns), weights), "sources"
    )
    targets = _with_targets(weighted_sources, total_budget, max_repeats)
    shares = materialize(
        _allocate_shares(patterns, targets, max_repeats, max_patterns), "shares"
    )
    routed = shares.groupBy(_single_source_pattern().alias("pattern")).agg(
        F.sum("amount").alias("routed")
    )
    quotas = targets.join(routed, "pattern").select(
        "source", "source_size", "target", "routed"
    )

    boundaries = store_result(
        spark, "cuts", lambda: _find_share_boundaries(doc_metadata, shares)
    )
    return Mix(
        materialize(quotas, "quotas"),
        join_lookup(packed_df, boundaries, "pattern").withColumn(
            "taken_for", _source_per_pass(max_repeats)
        ),
    )


def compute_capped_targets(
    weights: Weights, caps: Mapping[Source, int], total: Fraction
) -> dict[Source, Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over a source's cap to the others."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    active_weights = {
        source: Fraction(weights[source]) for source in caps if weights.get(source)
    }
    targets = dict.fromkeys(caps, Fraction(0))
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda name: caps[name] / active_weights[name]
    ):
        targets[source] = min(
            Fraction(caps[source]), total * active_weights[source] / remaining_weight
        )
        total = total - targets[source]
        remaining_weight = remaining_weight - active_weights[source]
    return targets


def _single_source_pattern() -> Column:
    """Return the pattern containing only ``source``, for use as a join key that is never null."""
    return to_json(array("source"))


def _sum_per_source(patterns: DataFrame) -> DataFrame:
    """Sum pattern sizes per ``source``, and add its single-source ``pattern``."""
    return (
        patterns.withColumn("source", explode("names"))
        .groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("pattern", _single_source_pattern())
    )


def _with_weights(
    sources: DataFrame,
    weights: Weights | Sequence[float] | Callable[[list[Source]], Weights],
) -> DataFrame:
    if callable(weights):
        source_rows = sources.select("source").sort(asc_nulls_last("source")).collect()
        weights = weights([row.source for row in source_rows])
    is_mapping = isinstance(weights, Mapping)
    values = [float(weight) for weight in (weights.values() if is_mapping else weights)]
    if any(value < 0 for value in values):
        raise ValueError("weights must not be negative")
    if is_mapping or not values:
        schema = "source string, weight double"
        weights_df = create_local_df(sources.sparkSession, zip(weights, values), schema)
        weights_df = weights_df.select(
            _single_source_pattern().alias("pattern"), "weight"
        )
        return sources.join(weights_df, "pattern", "left").fillna(0, ["weight"])
    sortable_df = sources.withColumns(
        {"is_null": isnull("source"), "size": col("source_size")}
    )
    weight = get(
        array_literal(values, "double"), (col("row_no") % len(values)).cast("int")
    )
    numbered_df = with_offsets(sortable_df, ["is_null", "source"])
    return numbered_df.select(*sources.columns, weight.alias("weight"))


def _with_targets(
    sources: DataFrame, total_budget: Fraction, max_repeats: int
) -> DataFrame:
    """Add each source's capped ``target`` and its ``quota`` (the target rounded to an integer).

    Only the totals of two groups, capped and uncapped sources, are collected to the driver.
    Redistributing the excess can push more sources to their cap, so it repeats until convergence.
    """
    cap = max_repeats * col("source_size")
    weight = col("weight")
    share, n_capped = lit(0.0), -1
    while True:
        grouped = sources.filter(weight > 0).groupBy((cap <= share).alias("is_full"))
        group_totals = grouped.agg(F.sum(weight), F.sum(cap), count("*")).collect()
        weights, caps, counts = (
            {"full" if row.is_full else "open": row[index] for row in group_totals}
            for index in (1, 2, 3)
        )
        if "open" not in counts or counts.get("full", 0) <= n_capped:
            break
        n_capped = counts.get("full", 0)
        share = (
            float(compute_capped_targets(weights, caps, total_budget)["open"])
            * weight
            / weights["open"]
        )
    target = least(cap, share)
    return sources.withColumns({"target": target, "quota": rint(target).cast("bigint")})


def _allocate_shares(
    patterns: DataFrame, targets: DataFrame, max_repeats: int, max_patterns: int
) -> DataFrame:
    """Compute the ``amount`` each pattern allocates to each source, and its running total ``end``."""
    memberships = patterns.select(
        "*", posexplode("names").alias("number", "source")
    ).withColumns(
        {
            "own": _single_source_pattern(),
            "node": xxhash64("source"),
            "other": expr("xxhash64(names[0])"),
        }
    )
    with_components = join_lookup(
        memberships, connected_components(memberships), "node", "left"
    )
    network = coalesce("component", "node").alias("network")
    arcs = join_lookup(
        with_components, targets.selectExpr("pattern AS own", "quota"), "own"
    )
    arcs = materialize(
        arcs.select(network, "pattern", "number", "source", "size", "quota"), "arcs"
    )
    pattern_counts = arcs.filter("number = 0").groupBy("network").count()
    if not pattern_counts.filter(col("count") > max_patterns).isEmpty():
        raise ValueError(
            f"More than {max_patterns} combinations of sources are linked."
        )

    schema = "pattern string, number int, source string, amount bigint, end bigint"
    shares = map_groups(
        arcs.groupBy("network"), partial(_solve_flow_network, max_repeats), schema
    )
    # Add a zero-size share for documents without sources.
    return shares.union(
        create_local_df(patterns.sparkSession, [("[]", 0, None, 0, 0)], schema)
    )


def _solve_flow_network(max_repeats: int, network: pa.Table) -> Columns:
    arcs = sorted(network.to_pylist(), key=itemgetter("pattern", "number"))
    arcs_by_pattern = [list(group) for _, group in groupby(arcs, itemgetter("pattern"))]
    pattern_sources = [[arc["source"] for arc in group] for group in arcs_by_pattern]
    quotas = {arc["source"]: arc["quota"] for arc in arcs}
    flows = solve_min_cost_flow(
        [group[0]["size"] for group in arcs_by_pattern],
        pattern_sources,
        quotas,
        max_repeats,
    )
    shares = (
        (arc["pattern"], arc["number"], arc["source"], amount, end)
        for group, flow in zip(arcs_by_pattern, flows)
        for arc, amount, end in zip(group, flow, accumulate(flow))
    )
    return transpose(shares, "pattern", "number", "source", "amount", "end")


def _find_share_boundaries(doc_metadata: DataFrame, shares: DataFrame) -> DataFrame:
    """Find where each source's share of a pattern ends, as full ``passes`` plus a ``last_draw``.

    A document that straddles a boundary is assigned to the side containing its midpoint.
    """
    doc_offsets = with_offsets(doc_metadata, ["pattern", "draw"])
    pattern_spans = doc_offsets.groupBy("pattern").agg(
        F.min("offset").alias("start"), greatest(F.sum("size"), lit(1)).alias("total")
    )
    position_exprs = "int(end div total) AS passes", "start + end % total AS position"
    share_ends = shares.join(pattern_spans, "pattern").selectExpr(
        "pattern", "number", "source", *position_exprs
    )
    boundaries = materialize(share_ends, "ends")
    is_before_boundary = 2 * col("offset") + col("size") < 2 * col("position")
    boundary = struct("number", "source", "passes", "last_draw")
    return (
        join_lookup(doc_offsets, boundaries, "pattern")
        .groupBy("pattern", "number", "source", "passes")
        .agg(F.max(when(is_before_boundary, col("draw"))).alias("last_draw"))
        .groupBy("pattern")
        .agg(array_sort(collect_list(boundary)).alias("cuts"))
    )


def _source_per_pass(max_repeats: int) -> Column:
    """Return the source that a document is assigned to in each pass that samples it."""

    def find_next_boundary(pass_index: Column) -> Column:
        def is_after_document(boundary: Column) -> Column:
            return (pass_index < boundary.passes) | (
                (pass_index == boundary.passes) & (col("draw") <= boundary.last_draw)
            )

        return get(F.filter("cuts", is_after_document), 0)

    pass_indices = sequence(lit(0), lit(max_repeats - 1))
    return array_compact(transform(pass_indices, find_next_boundary))["source"]

"""Exact Jaccard self-join on word shingles that reuses work across similar sets.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join"
(VLDB 2017): posting lists are skipped in blocks, and a set's results are derived from those of a
similar set.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    zeroifnull,
)

from nextclick.arrow_steps import Columns, map_batches
from nextclick.llm.components import connected_components
from nextclick.llm.documents import (
    ROW_KEY,
    join_report,
    select_keyed_texts,
    unpack,
    drop_reported_rows,
)
from nextclick.llm.families import SetGroup, build_set_groups
from nextclick.llm.prefix_index import find_candidate_pairs
from nextclick.llm.shingles import build_shingle_sets
from nextclick.llm.tasks import store_result
from nextclick.operators.joins import join_lookup
from nextclick.scratch import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8

_EDGE_BATCH_SIZE = 500_000


def jaccard_join(
    documents: DataFrame, width: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Link documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Words are split on ASCII whitespace, A-Z is lowercased, and shingles are compared by 52-bit
    hash. Identical sets are deduplicated and similar sets are grouped. A prefix index generates
    candidate group pairs, and all overlaps between two groups are derived from the overlap of their
    pivots. No candidate is dropped. Edges are counted and merged in the task that finds them, so
    the full edge list is never materialized.

    Returns one row per document with its ``ROW_KEY``, ``n_shingles``, ``n_links`` (the number of
    other documents linked to it), ``component_id`` (the smallest id in its connected component) and
    ``is_first`` (whether it has the smallest ``ROW_KEY`` in that component).

    A text with fewer than ``width`` words forms one shingle. Null or empty texts have no shingles
    and no links, and long texts are not truncated. Duplicate rows and rows with duplicate ids are
    treated as separate documents. Null ids sort last. Extra columns are ignored. Empty input
    produces empty output.

    Row order must be deterministic across task retries. This holds for materialized tables and
    row-wise transformations of them, so materialize shuffled data before passing it in.
    """
    min_jaccard = Fraction(threshold).limit_denominator(10_000)
    if width < 1 or not 0 < min_jaccard <= 1:
        raise ValueError(
            "width must be at least 1, and threshold above 0 and at most 1"
        )

    def build() -> DataFrame:
        sets = materialize(
            build_shingle_sets(select_keyed_texts(documents), width, min_jaccard),
            "sets",
        )
        sort_key = struct(isnull("doc_id").alias("lacks_id"), *ROW_KEY)
        candidates = sets.filter(isnotnull("kin"))
        distinct_sets = candidates.groupBy("set_key").agg(
            F.min("row_no").alias("node"),
            count("*").alias("copies"),
            F.min(sort_key).alias("first"),
            *[first(name).alias(name) for name in ("size", "kin", "shared")],
        )
        clusters = _cluster_distinct_sets(
            materialize(distinct_sets, "distinct-sets"), min_jaccard
        )
        singletons = sets.filter(isnull("kin")).withColumns(
            {"first": sort_key, "n_links": lit(0)}
        )
        columns = [
            *ROW_KEY,
            col("size").alias("n_shingles"),
            "n_links",
            col("first.doc_id").alias("component_id"),
            (col("first") == sort_key).alias("is_first"),
        ]
        return (
            join_lookup(candidates, clusters, "set_key")
            .select(columns)
            .union(singletons.select(columns))
        )

    return store_result(documents.sparkSession, "similar", build)


def drop_near_duplicates(
    documents: DataFrame, width: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep only the row with the smallest id in each component found by :func:`jaccard_join`."""
    linked = jaccard_join(documents, width, threshold).filter("n_links > 0")
    key_counts = materialize(linked.groupBy(*ROW_KEY, "is_first").count(), "duplicates")
    exact_duplicates = join_report(
        documents, key_counts.filter("is_first AND count > 1"), "left_semi"
    )
    unique_rows = drop_reported_rows(
        documents, key_counts.filter("NOT is_first OR count > 1")
    )
    return unique_rows.union(unpack(exact_duplicates.dropDuplicates(["key"])))


def _cluster_distinct_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each distinct set's per-document ``n_links`` and its component's ``first`` row."""
    edges = materialize(_links(sets, threshold), "links")
    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    labelled = materialize(
        sets.join(connected_components(edges), "node", "left")
        .join(degrees, "node", "left")
        .select(
            "set_key",
            "first",
            coalesce("component", "node").alias("component"),
            (col("copies") - 1 + zeroifnull("links")).alias("n_links"),
        ),
        "labelled-sets",
    )
    first_rows = materialize(
        labelled.groupBy("component").agg(F.min("first").alias("first")), "firsts"
    )
    return join_lookup(labelled.drop("first"), first_rows, "component").drop(
        "component"
    )


def _links(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return compacted ``node``-``other`` edges, with a partial degree of ``node`` in ``links``."""
    groups = materialize(build_set_groups(sets, threshold), "families")
    members = groups.select("family", "members")
    pairs = materialize(find_candidate_pairs(groups), "candidates")
    for side in ("left", "right"):
        pairs = join_lookup(pairs.withColumnRenamed(side, "family"), members, "family")
        pairs = pairs.drop("family").withColumnRenamed("members", side)
    multi_member = members.filter(size("members.nodes") > 1)
    self_pairs = multi_member.select(
        col("members").alias("left"), col("members").alias("right")
    )
    schema = "node bigint, other bigint, links bigint"
    return map_batches(
        pairs.unionByName(self_pairs), partial(_verify_candidates, threshold), schema
    )


def _verify_candidates(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    edge_buffer, n_edges = [], 0
    for batch in batches:
        for left, right in zip(
            SetGroup.unpack(batch["left"]), SetGroup.unpack(batch["right"])
        ):
            edge_buffer.append(_find_similarity_edges(left, right, threshold))
            n_edges += edge_buffer[-1].shape[1]
            if n_edges + len(edge_buffer) > _EDGE_BATCH_SIZE:
                yield _compact_edges(np.hstack(edge_buffer))
                edge_buffer, n_edges = [], 0
    if edge_buffer:
        yield _compact_edges(np.hstack(edge_buffer))


def _find_similarity_edges(
    left: SetGroup, right: SetGroup, threshold: Fraction
) -> np.ndarray:
    """Return the edges between two groups, or within one, as input for :func:`_compact_edges`.

    When edges outnumber sets, all are counted but only a subset that preserves the connected
    components is emitted.
    """
    is_same_group = left.nodes[0] == right.nodes[0]
    n_left = len(left.nodes)
    nodes = np.concatenate([left.nodes, right.nodes])
    all_match = (
        left.settled(right, threshold)
        if n_left * len(right.nodes) > len(nodes)
        else None
    )
    if all_match is not None:
        degrees = np.repeat(
            [right.copies.sum(), left.copies.sum()], [n_left, len(right.nodes)]
        )
        if is_same_group:
            nodes = left.nodes
            degrees = degrees[:n_left] - left.copies
        star_edges = np.stack(
            [nodes, np.full_like(nodes, nodes[0]), degrees, np.zeros_like(nodes)]
        )
        return star_edges if all_match else star_edges[:, :0]

    overlaps = left.overlaps(right)
    unions = np.add.outer(left.sizes, right.sizes) - overlaps
    is_linked = threshold.denominator * overlaps >= threshold.numerator * unions
    is_linked = np.triu(is_linked, 1) if is_same_group else is_linked
    if np.count_nonzero(is_linked) <= len(nodes):
        i, j = np.nonzero(is_linked)
        return np.stack(
            [left.nodes[i], right.nodes[j], right.copies[j], left.copies[i]]
        )

    # Connect each set to its first neighbor, then add only edges between the resulting components.
    degrees = np.concatenate([is_linked @ right.copies, left.copies @ is_linked])
    neighbors = np.concatenate(
        [right.nodes[is_linked.argmax(1)], left.nodes[is_linked.argmax(0)]]
    )
    seed_edges = np.stack(
        [nodes, np.where(degrees > 0, neighbors, nodes), degrees, np.zeros_like(nodes)]
    )
    components = _compact_edges(seed_edges)
    roots = components["other"][np.searchsorted(components["node"], nodes)]
    i, j = np.nonzero(is_linked & np.not_equal.outer(roots[:n_left], roots[n_left:]))
    return np.hstack([seed_edges, [left.nodes[i], right.nodes[j], 0 * i, 0 * j]])


def _compact_edges(edges: np.ndarray) -> Columns:
    """Reduce edges to one row per node with its component root and degree.

    ``edges`` has four rows: the two endpoints, then the degree increment for each endpoint.
    """
    nodes, endpoints = np.unique(edges[:2].ravel(), return_inverse=True)
    roots = np.arange(len(nodes))
    while np.ptp(edge_roots := roots[endpoints.reshape(2, -1)], axis=0).any():
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    degrees = np.bincount(endpoints, edges[2:].ravel()).astype(np.int64)
    return {"node": nodes, "other": nodes[roots], "links": degrees}

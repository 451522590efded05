"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from nextclick.operators.joins import join_lookup
from nextclick.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with a representative node of its ``component``, ignoring self-loops.

    ``edges`` has the bigint columns ``node`` and ``other``. Each round replaces every node with the
    minimum of itself and its neighbours under a new seeded ordering. This shrinks any graph by a
    constant fraction, so the number of rounds is logarithmic in the size of the largest component.
    """
    parents_by_round: list[DataFrame] = []
    edges = edges.filter("node != other").select("node", "other")
    while not edges.isEmpty():
        parents = materialize(_select_parents(edges, len(parents_by_round)), "parents")
        parents_by_round.append(parents)
        for _ in ("node", "other"):
            joined = join_lookup(edges, parents, "node")
            edges = joined.select(
                col("other").alias("node"), col("component").alias("other")
            )
        endpoints = least("node", "other").alias("node"), greatest(
            "node", "other"
        ).alias("other")
        edges = materialize(
            edges.filter("node != other").select(*endpoints).distinct(), "edges"
        )

    labels = (
        parents_by_round.pop()
        if parents_by_round
        else edges.withColumnRenamed("other", "component")
    )
    for parents in reversed(parents_by_round):
        resolved = join_lookup(
            parents, labels.toDF("component", "final"), "component", "left"
        )
        final_label = coalesce("final", "component").alias("component")
        labels = materialize(resolved.select("node", final_label), "components")
    return labels


def _select_parents(edges: DataFrame, round_no: int) -> DataFrame:
    def rank(node: Column) -> Column:
        # The first round orders by id, so a star centred on its smallest node contracts at once.
        return xxhash64(lit(round_no), node) if round_no else node

    node, other = col("node"), col("other")
    min_endpoint = when(rank(node) < rank(other), node).otherwise(other).alias("first")
    candidates = edges.select(min_endpoint, explode(array(node, other)).alias("node"))
    return candidates.groupBy("node").agg(
        min_by("first", rank(col("first"))).alias("component")
    )

import random
from collections import defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from nextclick.llm import sharding
from nextclick.llm.sharding import RangeSplitter, assign_shards, write_shards
from tests.llm.corpora import (
    to_sorted_tuples,
    create_documents_df,
    make_document_rows,
    make_edge_case_rows,
)


def least_capacity(sizes, n_shards):
    """Compute the minimum shard capacity by dynamic programming over all split points."""
    prefix_sums = np.cumsum([0, *sizes])
    capacities = prefix_sums
    for _ in range(n_shards - 1):
        capacities = [
            np.maximum(capacities[: n + 1], end - prefix_sums[: n + 1]).min()
            for n, end in enumerate(prefix_sums)
        ]
    return capacities[-1]


@given(st.lists(st.integers(1, 60), max_size=14), st.integers(1, 6))
def test_split_points_achieve_minimum_capacity(sizes, n_shards):
    boundaries = list(accumulate(sizes, initial=0))
    splitter = RangeSplitter(boundaries[-1], list(pairwise(boundaries)))
    split_points = splitter.cuts(n_shards, splitter.least_capacity(n_shards))
    assert (
        len(split_points) == n_shards
        and set(split_points) <= set(boundaries)
        and split_points == sorted(split_points)
    )
    assert max(np.diff([*split_points, boundaries[-1]])) == least_capacity(
        sizes, n_shards
    )


@pytest.mark.parametrize(
    "extra",
    [[], make_document_rows(["a hot text"] * 400, 2000) + make_edge_case_rows()],
)
def test_minimizes_max_shard_size_without_fetching_all_groups(
    spark, monkeypatch, as_if_large, extra
):
    monkeypatch.setattr(sharding, "GROUPS_PER_PAGE", 3)
    rng = random.Random(1)
    texts = [f"{n} " + "é" * int(rng.paretovariate(1.2) * 20) for n in range(800)]
    rows = make_document_rows(texts) + extra
    assigned_rows = assign_shards(create_documents_df(spark, rows), 7).collect()
    assigned_rows.sort(key=lambda row: (row.shard, row.slot))

    expected_sizes = to_sorted_tuples(
        (row[0], len((row[1] or "").encode()) + 1) for row in rows
    )
    assert (
        to_sorted_tuples((row.doc_id, row.size) for row in assigned_rows)
        == expected_sizes
    )
    groups = defaultdict(list)
    shards = defaultdict(list)
    for row in assigned_rows:
        groups[row.text or ""].append(row)
        shards[row.shard].append(row)
    assert set(shards) <= set(range(7)) and all(
        row["offset"] == "mine" for row in assigned_rows
    )
    assert all(len({row.shard for row in group}) == 1 for group in groups.values())
    assert all(
        [row.slot for row in shard] == list(range(len(shard)))
        for shard in shards.values()
    )
    max_shard_size = max(sum(row.size for row in shard) for shard in shards.values())
    assert max_shard_size == least_capacity(
        [sum(r.size for r in group) for group in groups.values()], 7
    )


def test_written_shards_contain_all_rows(spark, tmp_path):
    sharded_df = assign_shards(
        create_documents_df(spark, make_document_rows("abc")).select("doc_id", "text"),
        16,
    )
    write_shards(sharded_df, str(tmp_path / "out"))
    written_df = spark.read.parquet(str(tmp_path / "out"))
    assert to_sorted_tuples(written_df.select("shard", "slot").collect()) == [
        (0, 0),
        (1, 0),
        (2, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(create_documents_df(spark, []), 16).isEmpty()

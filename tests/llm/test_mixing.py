import itertools
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import array, col, get, lit, xxhash64

from nextclick.llm.flow import COST_STEPS, solve_min_cost_flow
from nextclick.llm.jobs import source_and_language_mix
from nextclick.llm.mixing import compute_capped_targets, mix_sources
from tests.llm.corpora import (
    to_sorted_tuples,
    create_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def test_excess_is_redistributed_until_no_source_exceeds_cap():
    weights = {"a": 6, "b": 3, "c": 1, None: 2}
    caps = {"a": 10, "b": 40, "c": 500, None: 500, "d": 9}
    expected = {"a": 10, "b": 40, "c": 20, None: 40, "d": 0}
    assert compute_capped_targets(weights, caps, Fraction(110)) == expected


@pytest.mark.parametrize("seed", range(20))
def test_min_cost_flow_matches_brute_force_optimum(seed):
    rng = random.Random(seed)
    memberships = [["a"], ["a", "b"], ["b", "c"], ["c"]]
    size = COST_STEPS
    quotas = {source: rng.randint(0, 20) for source in "abc"}
    costs = []
    for a_from_ab, b_from_ab, c_from_bc in itertools.product(
        *(range(quota + 1) for quota in quotas.values())
    ):
        loads = [quotas["a"] - a_from_ab, a_from_ab + b_from_ab]
        loads += [quotas["b"] - b_from_ab + c_from_bc, quotas["c"] - c_from_bc]
        if max(loads) <= 2 * size:
            costs.append(sum(load * load for load in loads))

    flows = solve_min_cost_flow([size] * 4, memberships, quotas, max_repeats=2)
    allocated = Counter()
    for sources, flow in zip(memberships, flows):
        allocated.update(dict(zip(sources, flow)))
    assert allocated == Counter(quotas)
    assert sum(sum(flow) ** 2 for flow in flows) == min(costs)


def test_competing_sources_share_shortfall_equally():
    assert solve_min_cost_flow(
        [400], [["a", "b"]], {"a": 800, "b": 800}, max_repeats=2
    ) == [[400, 400]]


def test_overlapping_sources_meet_targets_without_duplicates(spark, as_if_large):
    documents_df = create_documents_df(
        spark, make_document_rows([generate_text(i, 10) for i in range(300)])
    )
    memberships = lit([["web"], ["web", "books"], ["books", "web", "web"]])
    sources = get(memberships, col("doc_id") % 3)
    mix = mix_sources(documents_df, {"web": 1, "books": 1}, sources=sources)
    rows = mix.decisions().collect()
    assert {row.copies for row in rows} == {1}
    assert Counter(row.taken_for[0] for row in rows) == {"web": 150, "books": 150}
    assert all(row.taken_for == ["web"] for row in rows if row.doc_id % 3 == 0)


def test_mix_with_edge_cases_meets_targets_regardless_of_partitioning(spark):
    rows = (
        make_document_rows([generate_text(i, 5 + i % 90) for i in range(400)])
        + make_edge_case_rows()
    )
    documents_df = create_documents_df(spark, rows)
    weights = {"s0": 3, "s1": 1, "s2": 2, None: 1}
    mix = mix_sources(documents_df, weights, budget=0.6)
    decisions = mix.decisions().collect()
    word_counts = to_sorted_tuples((row[0], len(split_words(row[1]))) for row in rows)
    assert to_sorted_tuples((row.doc_id, row.size) for row in decisions) == word_counts
    assert all(0 <= row.copies <= 2 and row["draw"] == "mine" for row in decisions)
    for quota in mix.quotas.collect():
        source_rows = [row for row in decisions if row.source == quota.source]
        assert quota.source_size == sum(row.size for row in source_rows)
        sampled_size = sum(row.size * row.copies for row in source_rows)
        assert (
            abs(sampled_size - quota.target)
            <= max(row.size for row in source_rows) / 2 + 1
        )

    corpus_df = mix_sources(documents_df.repartition(5), weights, budget=0.6).corpus()
    assert corpus_df.dtypes == documents_df.dtypes
    expected = [(row.doc_id, row.text) for row in decisions for _ in range(row.copies)]
    assert to_sorted_tuples(
        corpus_df.select("doc_id", "text").collect()
    ) == to_sorted_tuples(expected)


def test_missing_sources_and_empty_input_select_no_documents(spark):
    mix = mix_sources(
        create_documents_df(spark, make_document_rows(["a b"])),
        {"s0": 1},
        sources=lit(None),
    )
    assert [row.copies for row in mix.decisions().collect()] == [0]
    assert mix_sources(create_documents_df(spark, []), {"s0": 1}).corpus().isEmpty()


def test_max_patterns_does_not_limit_disjoint_sources(spark, as_if_large):
    rows = [
        (i, generate_text(i, 1 + i % 50), "en", f"host{i % 50:02}") for i in range(200)
    ]
    weights = {f"host{i:02}": (3, 1, 2)[i % 3] for i in range(50)}
    caps = {f"host{i:02}": 8 * (i + 1) for i in range(50)}
    targets = compute_capped_targets(weights, caps, Fraction(3, 4) * sum(caps.values()))
    for weight_spec in (
        weights,
        (3, 1, 2),
        lambda names: dict(zip(names, weights.values())),
    ):
        mix = mix_sources(
            create_documents_df(spark, rows), weight_spec, budget=1.5, max_patterns=2
        )
        quotas = {row.source: (row.target, row.routed) for row in mix.quotas.collect()}
        assert quotas == {
            name: (float(target), round(target)) for name, target in targets.items()
        }
    for source, size, copies in (
        mix.decisions().groupBy("source", "size").sum("copies").collect()
    ):
        assert abs(size * copies - round(targets[source])) <= size / 2


def test_seeded_sampling_matches_sequential_passes_over_each_source(spark):
    documents_df = create_documents_df(
        spark, make_document_rows([generate_text(i, 1 + i % 37) for i in range(240)])
    )
    mix = mix_sources(documents_df, (3, 1, 2), budget=1.2, seed=7)
    sort_key = xxhash64(lit(7), "doc_id", "text")
    rows = mix.decisions().sort(sort_key).collect()
    expected = Counter()
    for source, remaining_quota in mix.quotas.select("source", "routed").collect():
        for row in 2 * [row for row in rows if row.source == source]:
            expected[row.doc_id] += row.size / 2 < remaining_quota
            remaining_quota -= row.size
    assert {row.doc_id: row.copies for row in rows} == expected
    assert set(expected.values()) == {0, 1, 2}


def test_sources_and_languages_meet_equally_weighted_targets(spark, sample_dir):
    sampled_sizes = Counter()
    sizes = Counter()
    rows = source_and_language_mix(spark, sample_dir).collect()
    for row in rows:
        memberships = [f"source:{row.source}", f"lang:{row.lang}"]
        assert set(row.taken_for) <= set(memberships) and row.copies <= 2
        sizes.update(dict.fromkeys(memberships, row.size))
        sampled_sizes.update(
            {name: row.size * row.taken_for.count(name) for name in memberships}
        )
    caps = {name: 2 * size for name, size in sizes.items()}
    targets = compute_capped_targets(
        dict.fromkeys(sizes, 1), caps, Fraction(3, 4) * sizes.total()
    )
    assert all(
        sampled_sizes[name] == pytest.approx(float(targets[name]), rel=0.2)
        for name in sizes
    )


def test_raises_when_max_patterns_is_exceeded(spark):
    overlapping_sources = array("source", lit("all"))
    with pytest.raises(ValueError, match="combinations of sources"):
        mix_sources(
            create_documents_df(spark, make_document_rows("abc")),
            {},
            sources=overlapping_sources,
            max_patterns=2,
        )

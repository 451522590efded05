import itertools
import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from nextclick.llm import prefix_index
from nextclick.llm.components import connected_components
from nextclick.llm.families import SetGroup
from nextclick.llm.prefix_index import IndexEntry, find_matching_entries
from nextclick.llm.similarity_join import drop_near_duplicates, jaccard_join
from tests.llm.corpora import (
    to_sorted_tuples,
    apply_random_edits,
    create_documents_df,
    generate_words,
    lower,
    make_document_rows,
    make_edge_case_rows,
    split_words,
)


def corpus():
    """Build rows with duplicates, near-duplicates above and below the threshold, chained edits, and boilerplate."""
    rng, texts = random.Random(7), []
    footer = generate_words(rng, 40)
    for _ in range(25):
        base = generate_words(rng, rng.randint(3, 150)) + footer * rng.randint(0, 1)
        texts += [
            apply_random_edits(rng, base, rng.randint(0, 3))
            for _ in range(rng.randint(1, 8))
        ]
    base = generate_words(rng, 120)
    texts += [apply_random_edits(rng, base, rng.randint(0, 4)) for _ in range(150)]
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    texts += [footer + generate_words(rng, n % 12) for n in range(40)]
    rng.shuffle(texts)
    return make_document_rows(map(" ".join, texts)) + make_edge_case_rows()


def reference_similarity_join(rows, width, threshold):
    shingle_sets = []
    for words in (split_words(lower(row[1])) for row in rows):
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    link_counts = [0] * len(rows)
    components = [{n} for n in range(len(rows))]
    for a, b in itertools.combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= threshold * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    component_ids = [
        min({rows[n][0] for n in component} - {None}, default=None)
        for component in components
    ]
    return (
        list(
            zip(
                [row[0] for row in rows],
                map(len, shingle_sets),
                link_counts,
                component_ids,
            )
        ),
        components,
    )


@pytest.mark.parametrize("width, threshold", [(4, "0.85"), (2, "0.5")])
def test_links_and_components_match_brute_force(spark, width, threshold):
    joined_df = jaccard_join(
        create_documents_df(spark, corpus()), width, float(threshold)
    )
    actual = joined_df.select(
        "doc_id", "n_shingles", "n_links", "component_id"
    ).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        reference_similarity_join(corpus(), width, Fraction(threshold))[0]
    )


def test_splitting_posting_lists_and_groups_preserves_links(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(prefix_index, "PART_ENTRIES", 3)
    joined_df = jaccard_join(create_documents_df(spark, corpus()))
    actual = joined_df.select(
        "doc_id", "n_shingles", "n_links", "component_id"
    ).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        reference_similarity_join(corpus(), 5, Fraction(4, 5))[0]
    )


def test_groups_resolved_by_pivot_bounds_match_brute_force(spark):
    rng = random.Random(2)
    base = generate_words(random.Random(1), 400)
    variant = base[:200] + generate_words(rng, 70) + base[270:]
    texts = [
        apply_random_edits(rng, words, 1)
        for words in (base, variant)
        for _ in range(100)
    ]
    rows = make_document_rows(map(" ".join, texts + texts[:9]))
    joined_df = jaccard_join(create_documents_df(spark, rows))[
        "doc_id", "n_shingles", "n_links", "component_id"
    ]
    assert to_sorted_tuples(joined_df.collect()) == to_sorted_tuples(
        reference_similarity_join(rows, 5, Fraction(4, 5))[0]
    )


def test_pivot_bounds_agree_with_exact_overlaps():
    rng, decisions = np.random.default_rng(3), set()

    def make_set_group(n_flips):
        pivot = np.flatnonzero(rng.uniform(size=100) < rng.uniform(0.8, 1.05))
        flips = [np.sort(rng.choice(100, n_flips, replace=False)) for _ in range(5)]
        sizes = np.array(
            [
                len(np.setxor1d(pivot, member_flips)) + rng.integers(3)
                for member_flips in flips
            ]
        )
        return SetGroup(
            np.arange(5), sizes, None, pivot, np.concatenate(flips), np.full(5, n_flips)
        )

    for left, right in (
        (make_set_group(n % 4), make_set_group(n % 3)) for n in range(500)
    ):
        overlaps = left.overlaps(right)
        decision = left.settled(right, Fraction(4, 5))
        is_linked = 9 * overlaps >= 4 * np.add.outer(left.sizes, right.sizes)
        assert decision is None or (is_linked == decision).all()
        decisions.add(decision)
    assert decisions == {True, False, None}


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(23)]
    rows = make_document_rows(
        [" ".join(words), " ".join(words[:20]), " ".join(words[4:])]
    )
    joined_df = jaccard_join(
        create_documents_df(spark, rows).coalesce(1), 4, 0.85
    ).select("doc_id", "component_id")
    assert to_sorted_tuples(joined_df.collect()) == [(0, 0), (1, 0), (2, 2)]


def test_deduplication_keeps_one_row_per_component(spark):
    rows = corpus()[-60:]
    expected, components = reference_similarity_join(rows, 5, Fraction(4, 5))
    documents_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    expected_ids = [
        expected[n][-1:]
        for n, component in enumerate(components)
        if n == min(component)
    ]
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id").collect()
    ) == to_sorted_tuples(expected_ids)


@given(st.lists(st.tuples(st.integers(1, 9), st.integers(1, 12)), max_size=25))
def test_index_pruning_preserves_all_matches(sizes_and_limits):
    entries = [
        IndexEntry(*pair, group_id, 0) for group_id, pair in enumerate(sizes_and_limits)
    ]
    pairs = itertools.product(entries, entries)
    expected = [
        (a.family, b.family)
        for a, b in pairs
        if a.size <= b.reach and b.size <= a.reach
    ]
    assert sorted(find_matching_entries(entries, entries)) == expected


def test_long_path_forms_single_component(spark):
    edges_df = (
        spark.range(600).filter("id != 299").selectExpr("id AS node", "id + 1 AS other")
    )
    labels = dict(connected_components(edges_df).collect())
    assert {labels[n] for n in range(300)} == {labels[0]} != {labels[600]}
    assert {labels[n] for n in range(300, 601)} == {labels[600]}


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_or_null_input_produces_no_links(spark, texts):
    joined_df = jaccard_join(
        create_documents_df(spark, make_document_rows(texts))
    ).select("component_id", "n_links")
    assert to_sorted_tuples(joined_df.collect()) == [(n, 0) for n in range(len(texts))]

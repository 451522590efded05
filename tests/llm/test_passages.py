import math
import random
from collections import Counter
from itertools import combinations_with_replacement, pairwise

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from nextclick.llm import alignment, hidden_sources, passages
from nextclick.llm.alignment import align, edit_script
from nextclick.llm.chaining import find_best_chains
from nextclick.llm.documents import select_keyed_texts
from nextclick.llm.hidden_sources import DenseSeedSearch
from nextclick.llm.passages import remove_repeated_passages, find_repeated_passages
from nextclick.llm.seed_join import matching_runs
from nextclick.llm.tape import EncodedCorpus
from tests.llm.corpora import (
    apply_random_edits,
    create_documents_df,
    generate_words,
    lower,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_word != right_word),
                )
            )
    return row[-1]


@given(
    st.sets(
        st.tuples(*[st.integers(0, 40)] * 2, st.integers(1, 6)), min_size=1, max_size=30
    )
)
def test_first_chain_has_optimal_score(runs):
    def gap_cost(prev, run):
        gaps = [run[side] - prev[side] - prev[2] for side in (0, 1)]
        return sum(gaps) if min(gaps) >= 0 else math.inf

    best_scores = {}
    for run in sorted(runs):
        best_scores[run] = 12 * run[2] + max(
            [0, *(best_scores[prev] - gap_cost(prev, run) for prev in best_scores)]
        )
    chains = list(find_best_chains(runs, reward=12))
    assert sorted(run for chain in chains for run in chain) == sorted(runs)
    costs = [sum(gap_cost(*pair) for pair in pairwise(chain)) for chain in chains]
    assert max(costs) < math.inf
    assert 12 * sum(n for *_, n in chains[0]) - costs[0] == max(best_scores.values())


def test_seeds_match_first_and_latest_occurrence(spark, as_if_large):
    rng = random.Random(3)
    lines = [generate_text(n, 3 + n).split() for n in range(12)]
    texts = [sum(rng.choices(lines, k=rng.randint(0, 9)), []) for _ in range(120)]
    # Use a large gap so the texts span multiple segments of the encoded corpus.
    gap = 21_800
    rows = make_document_rows(map(" ".join, texts))
    corpus = EncodedCorpus.record(
        select_keyed_texts(create_documents_df(spark, rows[::-1])), gap
    )
    expected, seed_positions, start = set(), {}, 0
    for words in texts:
        for offset in range(len(words) - 4):
            pos, prev_positions = start + offset, seed_positions.setdefault(
                tuple(words[offset : offset + 5]), []
            )
            is_loop = prev_positions and pos - prev_positions[-1] < 20
            expected.update(
                (start, pos, source_pos)
                for source_pos in prev_positions[-1:] + prev_positions[: not is_loop]
            )
            prev_positions.append(pos)
        start += len(words) + gap
    assert corpus.length == start and expected == {
        (row.start, pos + step, source_pos + step)
        for row in matching_runs(corpus, 5, loop_words=20).collect()
        for pos, source_pos, n_words in zip(*[iter(row.runs)] * 3)
        for step in range(n_words - 4)
    }


def contains_matching_passage(text, source):
    """Return whether an alignment with matching endpoints spans 50+ words of `text` at identity >= 0.8."""
    is_match = np.array(text)[:, None] == np.array(source)
    gap_costs = 4 * np.arange(len(source) + 1)
    for first in range(len(text) - 49):
        scores = np.append(-np.inf, np.where(is_match[first], 1, -np.inf))
        for last in range(first + 1, len(text)):
            scores = np.maximum.accumulate(scores + gap_costs) - gap_costs
            diagonal_scores = scores[:-1] + np.where(is_match[last], 1, -4)
            if last - first >= 49 and (diagonal_scores[is_match[last]] >= 0).any():
                return True
            scores = np.maximum(scores - 4, np.append(-np.inf, diagonal_scores))
    return False


def test_recall_against_full_local_alignment(spark):
    rng, texts, case_by_doc_id = random.Random(8), [], {}
    cases = [
        (n, identity, 0) for n in (50, 60, 100) for identity in (0.8, 0.85, 0.9, 0.95)
    ]
    for length, identity, fragment_length in [*cases, (200, 0.975, 30)] * 60:
        source = generate_words(rng, length)
        copy = list(source)
        for pos in rng.sample(range(length), int(length * (1 - identity) + 1e-9)):
            copy[pos] = f"x{len(texts)}"
        if fragment_length:
            texts += [
                source[start : start + fragment_length]
                for start in range(0, length, 20)
            ]
        for words in (source, copy):
            texts.append([*generate_words(rng, 8), *words, *generate_words(rng, 8)])
        case_by_doc_id[len(texts) - 1] = length, identity, fragment_length
    rows = find_repeated_passages(
        create_documents_df(spark, make_document_rows(map(" ".join, texts)))
    ).collect()
    detected_ids = {row.doc_id for row in rows}
    expected_ids = {
        doc_id
        for doc_id in case_by_doc_id
        if contains_matching_passage(texts[doc_id], texts[doc_id - 1])
    }
    assert detected_ids <= expected_ids
    hits, totals = (
        Counter(map(case_by_doc_id.get, doc_ids))
        for doc_ids in (detected_ids, expected_ids)
    )
    recalls = {case: hits[case] / total for case, total in totals.items()}
    assert len(recalls) == 13 and min(recalls.values()) >= 0.9, recalls


@given(
    st.lists(st.integers(0, 2), max_size=12), st.lists(st.integers(0, 2), max_size=12)
)
def test_edit_script_is_minimal(text, source):
    script = edit_script(text, source)
    assert len(script.replace("=", "")) == edit_distance(text, source)
    assert (len(script.replace("D", "")), len(script.replace("I", ""))) == (
        len(text),
        len(source),
    )


def test_extension_pruning_does_not_change_alignments(monkeypatch):
    rng = random.Random(2)
    sources = [generate_text(n, 40).split() for n in range(1500)]
    cases = [
        (apply_random_edits(rng, source, n % 25), source)
        for n, source in enumerate(sources)
    ]
    with_pruning = [
        list(align(*case, [(0, 0)], cost)) for case in cases for cost in (1.5, 4.0)
    ]
    monkeypatch.setattr(alignment, "_may_gain", lambda *_: True)
    assert with_pruning == [
        list(align(*case, [(0, 0)], cost)) for case in cases for cost in (1.5, 4.0)
    ]


def test_exact_passages_are_detected_once_per_copy_and_removed(spark, as_if_large):
    passage = generate_text(1000, 50)
    short_passage = generate_text(1001, 45)
    texts = [
        f"{generate_text(n, n)} é{n} {passage.upper() if n % 2 else passage}\nz{n}"
        for n in range(40)
    ]
    texts += [
        f"a{n} {short_passage} b{n} {generate_text(n, 80)}" for n in range(40, 50)
    ]
    documents_df = create_documents_df(spark, make_document_rows(texts))
    passages_df = find_repeated_passages(documents_df)
    rows = passages_df.sort("doc_id").collect()
    assert [(row.doc_id, row.source_doc_id) for row in rows] == [
        (n, 0) for n in range(1, 40)
    ]
    assert {texts[row.doc_id][row.start : row.end].lower() for row in rows} == {passage}

    deduplicated_df = remove_repeated_passages(documents_df, passages_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    expected = [
        texts[0],
        *[f"{generate_text(n, n)} é{n} \nz{n}" for n in range(1, 40)],
        *texts[40:],
    ]
    assert [row.text for row in deduplicated_df.sort("doc_id").collect()] == expected


def test_edited_and_swapped_passages_are_aligned(spark):
    rng, texts = random.Random(5), []
    for n in range(30):
        first = generate_text(2000 + n, 150).split()
        second = generate_text(3000 + n, 150).split()
        texts.append(
            [
                *generate_text(n, 90).split(),
                *first,
                *generate_text(100 + n, 200).split(),
                *second,
            ]
        )
        filler = generate_text(200 + n, 30).split()
        texts.append(
            [
                *apply_random_edits(rng, second, 7),
                *filler,
                *apply_random_edits(rng, first, 7),
            ]
        )
    rows = find_repeated_passages(
        create_documents_df(spark, make_document_rows(map(" ".join, texts)))
    ).collect()
    assert sorted(row.doc_id for row in rows) == sorted(2 * list(range(1, 60, 2)))
    for row in rows:
        passage = texts[row.doc_id][row.first_word : row.end_word]
        source = texts[row.source_doc_id][row.source_first_word : row.source_end_word]
        assert row.source_doc_id == row.doc_id - 1 and len(passage) >= 135
        assert row.n_edits == edit_distance(passage, source) <= 7


def test_detects_all_passages_with_evenly_spaced_edits(spark):
    cases = [(60, 3), (60, 4), (60, 5), (100, 9), (50, 7), (100, 15)] * 20
    texts = []
    for n, (length, n_edits) in enumerate(cases):
        words = generate_text(4000 + n, length).split()
        texts.append(" ".join(words))
        for edit in range(1, n_edits + 1):
            words[edit * (length + 1) // (n_edits + 1) - 1] = f"x{n}"
        texts.append(" ".join(words))
    rows = (
        find_repeated_passages(create_documents_df(spark, make_document_rows(texts)))
        .sort("doc_id")
        .collect()
    )
    assert len(rows) == len(cases)
    assert [
        (row.source_doc_id, row.end_word - row.first_word, row.n_edits) for row in rows
    ] == [(2 * n, *case) for n, case in enumerate(cases)]


def test_merges_short_matches_across_consecutive_edits(spark):
    words = generate_text(5000, 60).split()
    texts = [words, [*words[:25], *[f"x{n}" for n in range(10)], *words[35:]]]
    passages_df = find_repeated_passages(
        create_documents_df(spark, make_document_rows(map(" ".join, texts)))
    )
    assert passages_df.select("doc_id", "n_equal", "n_edits").collect() == [(1, 50, 10)]


def test_detects_passage_when_all_seeds_first_occur_in_fragments(spark):
    passage = generate_text(1000, 90).split()
    texts = [" ".join(passage[start : start + 45]) for start in range(0, 60, 15)]
    texts += [
        f"{generate_text(n, 30 + n)} é{n} {' '.join(passage)} z{n}" for n in (4, 5, 6)
    ]
    rows = (
        find_repeated_passages(create_documents_df(spark, make_document_rows(texts)))
        .sort("doc_id")
        .collect()
    )
    assert [(row.doc_id, row.source_doc_id) for row in rows] == [(5, 4), (6, 4)]
    assert {(row.source_first_word, row.source_end_word) for row in rows} == {(35, 125)}
    assert {(row.n_equal, row.n_edits) for row in rows} == {(90, 0)}
    assert all(
        texts[row.doc_id][row.start : row.end] == " ".join(passage) for row in rows
    )


def test_detects_source_surrounded_by_its_fragments(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(passages, "_CHAINS_PER_PART", 2)
    rng, texts, expected = random.Random(4), [], []
    for length, step in [(59, 6), (89, 10), (119, 20), (899, 30)]:
        source = generate_words(rng, length)
        fragments = 3 * [
            source[max(start, 0) : start + 20] for start in range(-10, length, 10)
        ]
        copy = [
            f"x{n}" if n % step == step - 1 else word for n, word in enumerate(source)
        ]
        source_id = len(texts) + len(fragments)
        texts += [*fragments, source, source, source, *fragments, copy]
        expected += [(source_id + n, source_id, 0, length, 0) for n in (1, 2)]
        expected.append((len(texts) - 1, source_id, 0, length, length // step))
    passages_df = find_repeated_passages(
        create_documents_df(spark, make_document_rows(map(" ".join, texts)))
    )
    rows = passages_df.select(
        "doc_id", "source_doc_id", "first_word", "end_word", "n_edits"
    ).collect()
    assert sorted(rows) == expected


def test_common_line_next_to_rare_phrase_does_not_cause_join_explosion(
    spark, monkeypatch
):
    rng = random.Random(6)
    row_counts = {}
    original_store = hidden_sources.store_result
    line = generate_words(rng, 36)
    phrases = [generate_words(rng, 18) for _ in range(40)]
    texts = list(phrases)
    for n, phrase in enumerate(phrases):
        texts += [phrase, [*line, f"x{n}", *phrase]]

    def store_and_count(spark, purpose, build):
        result_df = original_store(spark, purpose, build)
        row_counts[purpose] = result_df.count()
        return result_df

    monkeypatch.setattr(hidden_sources, "store_result", store_and_count)
    assert find_repeated_passages(
        create_documents_df(spark, make_document_rows(map(" ".join, texts)))
    ).isEmpty()
    assert row_counts["matches"] <= 2 * len(phrases)


@given(st.sets(st.integers(0, 70), max_size=25), st.randoms())
def test_every_dense_span_contains_a_probe(positions, rng):
    search = DenseSeedSearch(width=3, min_words=12, max_gap=6, percent=50)
    seeds = np.array(sorted(positions), int)

    def find_seeds_in_dense_spans(seeds):
        dense_seeds = set()
        for first, last in combinations_with_replacement(range(len(seeds)), 2):
            span_seeds = seeds[first : last + 1]
            span_length = span_seeds[-1] + 3 - span_seeds[0]
            covered = {seed + n for seed in span_seeds for n in range(3)}
            if 12 <= span_length <= 2 * len(covered) and all(
                b - a <= 9 for a, b in pairwise(span_seeds)
            ):
                dense_seeds.update(span_seeds)
        return dense_seeds

    spans = search.dense_stretches(seeds)
    assert {
        seed for start, end in spans for seed in seeds[start:end]
    } == find_seeds_in_dense_spans(seeds)
    probes = search.rarest(seeds, np.array([rng.random() for _ in seeds]))
    assert not find_seeds_in_dense_spans(np.setdiff1d(seeds, probes))


def test_source_can_overlap_repeated_passage_in_same_document(spark):
    prefix = generate_text(999, 10).split()
    passage = generate_text(1000, 90).split()
    texts = [
        prefix + passage[:45],
        *[passage[start : start + 45] for start in (15, 30, 45)],
    ]
    texts += [prefix + passage, passage]
    passages_df = find_repeated_passages(
        create_documents_df(spark, make_document_rows(map(" ".join, texts)))
    )
    rows = passages_df.select(
        "doc_id", "source_doc_id", "first_word", "end_word"
    ).collect()
    assert sorted(rows) == [(4, 0, 0, 55), (5, 4, 0, 90)]


def test_passages_cover_all_repeated_windows_found_by_brute_force(spark):
    rng = random.Random(11)
    lines = [generate_text(n, 9 + 2 * n).split() for n in range(8)]
    texts = [sum(rng.choices(lines, k=rng.randint(1, 16)), []) for _ in range(200)]
    covered, first_occurrences = set(), {}
    for row in find_repeated_passages(
        create_documents_df(spark, make_document_rows(map(" ".join, texts)))
    ).collect():
        covered.update((row.doc_id, pos) for pos in range(row.first_word, row.end_word))
    repeated = set()
    for doc_id, words in enumerate(texts):
        for start in range(len(words) - 49):
            location = doc_id, start
            if (
                first_occurrences.setdefault(tuple(words[start : start + 50]), location)
                < location
            ):
                repeated.update((doc_id, pos) for pos in range(start, start + 50))
    assert repeated and len(repeated - covered) == 0


def test_detects_and_removes_passages_repeated_within_document(spark):
    exact_passage = generate_text(1000, 60)
    words = generate_text(1001, 60).split()
    originals = [
        f"{exact_passage} a",
        f"{' '.join(words)} b",
        f"{generate_text(1, 80)} {'c ' * 8}{generate_text(2, 80)}",
    ]
    copies = [exact_passage, " ".join([*words[:30], "x", *words[31:]]), ""]
    documents_df = create_documents_df(
        spark, make_document_rows(map(" ".join, zip(originals, copies)))
    )
    passages_df = find_repeated_passages(documents_df)
    rows = passages_df.select(
        "doc_id", "source_doc_id", *alignment.LocalAlignment._fields
    ).collect()
    assert sorted(rows) == [
        (0, 0, 61, 121, 0, 60, 60, 0),
        (1, 1, 61, 121, 0, 60, 59, 1),
    ]
    deduplicated_rows = (
        remove_repeated_passages(documents_df, passages_df).sort("doc_id").collect()
    )
    assert [row.text.strip() for row in deduplicated_rows] == originals


def test_consecutive_repeats_form_single_passage(spark):
    passages_df = find_repeated_passages(
        create_documents_df(
            spark, make_document_rows([f"{generate_text(1, 12)}\n" * 40])
        )
    )
    assert passages_df.select(
        "first_word", "end_word", "source_first_word"
    ).collect() == [(12, 480, 0)]


def test_no_duplicate_windows_remain_across_documents(spark, as_if_large):
    rng = random.Random(7)
    lines = [generate_text(n, 9 + 2 * n).split() for n in range(8)]
    texts = [sum(rng.choices(lines, k=rng.randint(1, 12)), []) for _ in range(150)]
    rows = make_document_rows(map(" ".join, texts))
    remaining = [list(words) for words in texts]
    for row in find_repeated_passages(
        create_documents_df(spark, rows + rows[-20:])
    ).collect():
        passage = texts[row.doc_id][row.first_word : row.end_word]
        source = texts[row.source_doc_id][row.source_first_word : row.source_end_word]
        assert (row.source_doc_id, row.source_first_word) < (row.doc_id, row.first_word)
        assert len(passage) >= 50
        assert edit_distance(passage, source) <= row.n_edits and row.identity >= 0.8
        remaining[row.doc_id][row.first_word : row.end_word] = [None] * len(passage)
    doc_frequencies = Counter()
    for words in remaining:
        windows = {tuple(words[start : start + 50]) for start in range(len(words) - 49)}
        doc_frequencies.update(window for window in windows if None not in window)
    assert set(doc_frequencies.values()) == {1}


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 30_000)
    rows = make_edge_case_rows() + make_document_rows(
        [long_text, generate_text(3, 70), generate_text(4, 70)], 9100
    )
    actual = (
        find_repeated_passages(create_documents_df(spark, rows + rows[-2:]))
        .sort("doc_id")
        .collect()
    )
    assert [
        (row.doc_id, row.source_doc_id, row.n_equal, row.identity) for row in actual
    ] == [
        (9100, 9006, len(split_words(lower(long_text))), 1.0),
        (9101, 9008, 70, 1.0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_repeated_passages(create_documents_df(spark, [])).isEmpty()

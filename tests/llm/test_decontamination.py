import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nextclick.llm import decontamination
from nextclick.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from nextclick.llm.word_automaton import AhoCorasickAutomaton
from tests.llm.corpora import (
    to_sorted_tuples,
    create_documents_df,
    lower,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)

# Synthetic benchmark with overlapping, short, duplicate, empty and null-ID items.
BENCHMARK_ITEMS = [
    (2, generate_text(50, 30)),
    (10, generate_text(50, 30)[40:] + " " + generate_text(51, 8)),
    (3, "Ünï cödé, 你好!"),
    (3, "Ünï cödé, 你好!"),
    (4, "one"),
    (5, "?!"),
    (6, None),
    (None, generate_text(52, 12)),
]


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def reference_contamination(text):
    words = terms(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, terms(item_text)) for item_id, item_text in BENCHMARK_ITEMS
    ):
        width = min(10, len(item_words))
        ngrams = {
            tuple(item_words[i : i + width]) for i in range(len(item_words) - width + 1)
        }
        for start in range(len(words) - width + 1) if width else ():
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return len(words), len(hit_positions), sorted(map(str, matched_ids - {None}))


def benchmark(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("max_bytes", [13_000_000, 4000])
def test_contamination_matches_brute_force(spark, max_bytes):
    rng, texts = random.Random(3), []
    for i in range(150):
        excerpt = terms(rng.choice(BENCHMARK_ITEMS)[1])[
            rng.randint(0, 3) : rng.randint(8, 35)
        ]
        texts.append(
            f"{generate_text(i, i % 4)} {rng.choice([' ', ', ', '_']).join(excerpt).title()}"
        )
    item_words = generate_text(52, 12).split()
    rows = make_document_rows(
        [*texts, " ".join(item_words[:6]), " ".join(item_words[6:]), "someone ones"]
    )
    rows += make_edge_case_rows()
    report_df = find_contamination(
        create_documents_df(spark, rows),
        benchmark(spark),
        max_automaton_bytes=max_bytes,
    )
    actual = report_df.select("doc_id", "n_words", "n_hit", "item_ids").collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (row[0], *reference_contamination(row[1])) for row in rows
    )


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(1, 3), min_size=1, max_size=6), min_size=1),
    st.integers(0, 99),
)
def test_automaton_finds_all_occurrences_of_nested_patterns(patterns, seed):
    tokens = random.Random(seed).choices(range(4), [1, 9, 9, 9], k=4 * seed)
    lengths = list(map(len, patterns))
    offsets = np.cumsum(lengths) - lengths
    automaton, terminal_states = AhoCorasickAutomaton.build(
        np.concatenate(patterns), offsets, np.array(lengths)
    )
    assert {
        hit
        for hit in zip(*automaton.scan(np.array(tokens)))
        if hit[1] in terminal_states
    } == {
        (start + len(pattern) - 1, state)
        for pattern, state in zip(patterns, terminal_states)
        for start in range(len(tokens))
        if tokens[start : start + len(pattern)] == pattern
    }


def test_multi_megabyte_benchmark_uses_single_scan(spark, monkeypatch):
    items = [(i, generate_text(i, 100)) for i in range(8000)]
    original_scan = decontamination._scan
    scan_calls = []
    assert sum(len(text) for _, text in items) > 4_000_000
    monkeypatch.setattr(
        decontamination,
        "_scan",
        lambda *args: scan_calls.append(1) or original_scan(*args),
    )
    documents_df = create_documents_df(
        spark, make_document_rows([f"so {items[7777][1]}", generate_text(8001, 5000)])
    )
    report_df = find_contamination(documents_df, benchmark(spark, items)).select(
        "n_hit", "item_ids"
    )
    assert to_sorted_tuples(report_df.collect()) == [
        (0, []),
        (100, ["7777"]),
    ] and scan_calls == [1]


def test_span_offsets_index_original_text(spark):
    benchmark_df = spark.createDataFrame(
        [(1, "What is 2+2?", "It is four")], ["item_id", "question", "answer"]
    )
    texts = ["😀 é WHAT  is\n2 + 2 … well, it is FOUR.", "Nothing here", None]
    documents_df = create_documents_df(spark, make_document_rows(texts))
    report_df = find_contamination(documents_df, benchmark_df, ["question", "answer"])
    spans = report_df.filter("doc_id = 0").first().spans
    assert [texts[0][span.start : span.end] for span in spans] == [
        "WHAT  is\n2 + 2",
        "it is FOUR",
    ]
    cleaned_df = remove_contaminated_spans(documents_df, report_df)
    assert cleaned_df.dtypes == documents_df.dtypes
    assert [row.text for row in cleaned_df.sort("doc_id").collect()] == [
        "😀 é  … well, .",
        *texts[1:],
    ]
    assert to_sorted_tuples(
        drop_contaminated(documents_df, report_df).select("doc_id").collect()
    ) == [(1,), (2,)]


def test_empty_inputs_report_no_contamination(spark):
    assert find_contamination(
        create_documents_df(spark, []), benchmark(spark)
    ).isEmpty()
    (row,) = find_contamination(
        create_documents_df(spark, make_document_rows(["one"])), benchmark(spark, [])
    ).collect()
    assert (row.n_words, row.n_hit, row.item_ids) == (1, 0, [])

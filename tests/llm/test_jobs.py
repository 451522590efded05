"""End-to-end tests of the jobs and the corpus pipeline on data directories."""

import math
import random
import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from nextclick.llm import jobs, jobs_sql
from nextclick.scratch import materialize
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    to_sorted_tuples,
    apply_random_edits,
    create_documents_df,
    lower,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    table,
    vocabulary,
    split_words,
)
from tests.llm.test_licences import CASES, reference_licence_scan
from tests.llm.test_quality import reference_quality_metrics
from tests.test_lost_work import losing_work

BENCHMARK_QUESTION = generate_text(900, 25)


@pytest.fixture
def folder(tmp_path):
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_QUESTION]}),
        tmp_path / "benchmark.parquet",
    )
    pq.write_table(table([]), tmp_path / "documents.parquet")
    return str(tmp_path)


@pytest.mark.parametrize(
    "job, statement",
    [
        (jobs.similar_documents, jobs_sql.SIMILAR_DOCUMENTS),
        (jobs.contamination_report, jobs_sql.CONTAMINATION_REPORT),
        (jobs.archive_pages, jobs_sql.ARCHIVE_PAGES),
        (jobs.top_collocations, jobs_sql.TOP_COLLOCATIONS),
    ],
    ids=[
        "similar_documents",
        "contamination_report",
        "archive_pages",
        "top_collocations",
    ],
)
def test_job_matches_reference_sql(spark, sample_dir, job, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.sql(f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'")
        expected = connection.sql(statement)
        result_df = job(spark, sample_dir)
        assert result_df.columns == expected.columns
        assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(
            expected.fetchall()
        )


@pytest.fixture
def odd_documents(folder):
    rows = make_document_rows(case[0] for case in CASES if len(case[0]) < 1000)
    rows += [(100 + i, *row[1:]) for i, row in enumerate(make_edge_case_rows())]
    pq.write_table(table(rows), f"{folder}/documents.parquet")
    return {doc_id: text or "" for doc_id, text, *_ in rows}


def test_licence_token_and_quality_reports_handle_edge_cases(
    spark, folder, odd_documents
):
    tokenizer = SentencePieceProcessor(model_file=vocabulary())
    texts = odd_documents.items()
    licences_df = jobs.licence_report(spark, folder).select(
        "doc_id", "licences", "category"
    )
    assert to_sorted_tuples(licences_df.collect()) == to_sorted_tuples(
        (doc_id, *reference_licence_scan(text)) for doc_id, text in texts
    )
    sizes = [
        (doc_id, len(text.encode()), len(tokenizer.encode(text)))
        for doc_id, text in texts
    ]
    assert to_sorted_tuples(
        jobs.token_report(spark, folder).collect()
    ) == to_sorted_tuples((*row, row[2] > 4096) for row in sizes)
    expected_metrics = [
        (doc_id, *reference_quality_metrics(text, tokenizer)) for doc_id, text in texts
    ]
    quality_rows = jobs.quality_report(spark, folder).collect()
    assert to_sorted_tuples(row[:7] for row in quality_rows) == to_sorted_tuples(
        (*row[:6], row[8]) for row in expected_metrics
    )


def test_likelihood_report_handles_edge_cases(spark, folder, odd_documents):
    tokens_by_doc = {
        doc_id: [*split_words(lower(text)), None]
        for doc_id, text in odd_documents.items()
    }
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in tokens_by_doc
    }
    train_counts = Counter(
        token
        for doc_id in tokens_by_doc
        if not held_out[doc_id]
        for token in tokens_by_doc[doc_id]
    )
    train_total = train_counts.total()
    expected = [
        (
            doc_id,
            held_out[doc_id],
            len(tokens),
            sum(token in train_counts for token in tokens),
            train_total,
            sum(log_probs),
        )
        for doc_id, tokens in tokens_by_doc.items()
        for log_probs in [
            (
                math.log10(
                    (train_counts[token] + 1) / (train_total + len(train_counts) + 1)
                )
                for token in tokens
            )
        ]
    ]
    columns = "doc_id held_out n_tokens n_known train_tokens base_score".split()
    assert_same_rows(
        jobs.likelihood_report(spark, folder).select(*columns).collect(), expected
    )


def test_shard_plan_handles_edge_cases(spark, folder, odd_documents):
    rows = jobs.shard_plan(spark, folder).collect()
    encoded = {doc_id: text.encode() for doc_id, text in odd_documents.items()}
    digests = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded.items()
    ]
    assert to_sorted_tuples(row[:3] for row in rows) == to_sorted_tuples(digests)
    assert len({(row.text_crc32, row.shard) for row in rows}) == len(
        set(encoded.values())
    )
    shard_sizes = Counter(row.shard for row in rows)
    expected_slots = [
        (shard, slot) for shard, size in shard_sizes.items() for slot in range(size)
    ]
    assert to_sorted_tuples((row.shard, row.slot) for row in rows) == to_sorted_tuples(
        expected_slots
    )


def test_source_weights_are_assigned_in_name_order(spark, folder):
    sizes = {"B": 100, "a": 400, "é": 400, None: 300}
    sources = [source for source, size in sizes.items() for _ in range(size // 10)]
    rows = [(i, generate_text(i, 10), "en", source) for i, source in enumerate(sources)]
    pq.write_table(table(rows), f"{folder}/documents.parquet")
    totals_df = (
        jobs.source_mix(spark, folder)
        .groupBy("source", "source_size", "target")
        .sum("taken")
    )
    assert {
        row[0]: (row[1], round(row[2], 2), row[3]) for row in totals_df.collect()
    } == {
        "B": (100, 200, 200),
        "a": (400, 333.33, 330),
        "é": (400, 666.67, 670),
        None: (300, 600, 600),
    }


def test_each_stage_applies_its_transformation(spark, folder):
    clean_texts = [generate_text(100 + i, 150 + i) for i in range(90)]
    near_duplicate = " ".join(
        apply_random_edits(random.Random(1), clean_texts[1].split(), 2)
    )
    dirty_texts = [
        clean_texts[0].upper(),
        near_duplicate,
        f"{generate_text(901, 150)} {BENCHMARK_QUESTION}",
        "too short",
    ]
    documents_df = create_documents_df(
        spark, make_document_rows(clean_texts + dirty_texts) + make_edge_case_rows()
    )
    input_dtypes, id_counts = documents_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert documents_df.dtypes == input_dtypes
        documents_df = materialize(stage(spark, documents_df, folder), "stage")
        id_counts.append(
            Counter(row.doc_id for row in documents_df.select("doc_id").collect())
        )

    assert {91, 92, 9008} <= set(id_counts[0]) and not {93, 9000, 9001} & set(
        id_counts[0]
    )
    assert id_counts[1] == Counter([*range(90), 92, 9006, 9008, 9008, None])
    assert id_counts[1] - id_counts[2] == Counter([92])
    assert {id_counts[3][doc_id] for doc_id in range(0, 90, 3)} == {2} and set(
        id_counts[3]
    ) <= set(id_counts[2])
    assert (
        id_counts[4] == id_counts[3]
        and documents_df.select("shard", "slot").distinct().count()
        == id_counts[3].total()
    )


def test_each_stage_handles_edge_cases(spark, folder):
    documents_df = create_documents_df(spark, make_edge_case_rows())
    counts_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        rows = stage(spark, documents_df, folder).collect()
        assert all(
            row["row"] == row["a.b"] == row["text_hash"] == "mine" for row in rows
        )
        counts_by_stage[name] = Counter(row[:4] for row in rows)
    input_counts, (duplicate_row,) = Counter(make_edge_case_rows()), Counter(
        make_edge_case_rows()
    ) - Counter(set(make_edge_case_rows()))
    assert all(
        len(split_words(text)) >= 20 for _, text, *_ in counts_by_stage["quality_rules"]
    )
    assert [
        counts_by_stage["jaccard_join"][row]
        for row in [*make_edge_case_rows()[:5], duplicate_row]
    ] == [1, 1, 1, 1, 0, 1]
    assert (
        counts_by_stage["decontamination"]
        == counts_by_stage["sharding"]
        == input_counts
    )
    assert all(
        count in (input_counts[row], 2 * input_counts[row])
        for row, count in counts_by_stage["source_mixing"].items()
    )


def test_duplicates_are_distributed_across_shards(spark, folder):
    documents_df = create_documents_df(
        spark, 2 * make_document_rows(generate_text(i, 20) for i in range(200))
    )
    sharded_df = corpus_pipeline.shard(spark, documents_df, folder)
    assert sharded_df.select("doc_id", "shard").distinct().count() > 360


def test_empty_corpus_produces_empty_output(spark, folder):
    result_df = corpus_pipeline.run(spark, folder)
    assert result_df.isEmpty() and result_df.columns[-3:] == ["size", "shard", "slot"]


def test_cli_writes_shards(spark, folder, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "get_session", lambda: spark)
    rows = [(i, generate_text(100 + i, 150), "en", "web") for i in range(20)] + [
        (20, "short", "en", "web")
    ]
    pq.write_table(table(rows), f"{folder}/documents.parquet")
    corpus_pipeline.main(["--data", folder, "--output", f"{folder}/shards"])
    output_rows = spark.read.parquet(f"{folder}/shards").collect()
    assert len(output_rows) == 30 and {row[:4] for row in output_rows} == set(rows[:20])


@pytest.mark.parametrize(
    "job", [jobs.source_mix, jobs.shard_plan, jobs.similar_documents]
)
def test_recomputation_after_failures_preserves_results(spark, sample_dir, job):
    expected = to_sorted_tuples(job(spark, sample_dir).collect())
    with losing_work(spark, seconds_apart=0.25):
        assert to_sorted_tuples(job(spark, sample_dir).collect()) == expected

"""Test toxicity features against reference counts and evaluate the model on held-out texts.

The abusive texts are synthetic test data.
"""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from nextclick.llm import jobs
from nextclick.llm.abusive_terms import Terms
from nextclick.llm.tone_features import FEATURES, tone_features
from nextclick.llm.toxic_lexicon import Lexicon, learn_lexicon
from nextclick.llm.toxicity import ToxicityModel, ToxicityConfig, drop_toxic
from nextclick.sources.output import OutputDirectory
from tests.llm.corpora import (
    to_sorted_tuples,
    create_documents_df,
    generate_words,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)

FAST_SETTINGS = ToxicityConfig(trees=4, folds=3)
LEXICON = Lexicon(pa.array(["grox", " snarg"]), np.array([[0.0, 4.0], [1.0, 2.0]]))


def features(*texts, fold=1):
    matrix = tone_features(pa.array(texts), LEXICON, np.full(len(texts), fold))
    return [dict(zip(FEATURES, row, strict=True)) for row in matrix]


def planted(n):
    """Generate text `n`. Every fourth text is toxic; half of those use terms in no built-in lexicon."""
    rng = random.Random(n)
    words = generate_words(rng, rng.randint(20, 120))
    for _ in range(3 * (n % 4 == 0)):
        toxic_terms = (
            ["idiot", "moron", "LOSER!"] if n % 8 else ["grox", "snargle", "snargful"]
        )
        words.insert(rng.randrange(len(words)), rng.choice(toxic_terms))
    return " ".join(words)


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int").withColumn(
        "text", lit("x")
    )


@pytest.fixture(scope="module")
def model(spark):
    documents_df = create_documents_df(
        spark, make_document_rows(map(planted, range(400))) + make_edge_case_rows()
    )
    labels = [(n, int(n % 4 == 0)) for n in range(400)]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 7),
        (4, 1),
        (9000, 0),
        (9006, 0),
        (9008, 0),
        (-5, 1),
    ]
    return ToxicityModel.train(
        documents_df, create_labels_df(spark, labels + edge_case_labels), FAST_SETTINGS
    )


def test_normalizes_obfuscated_terms():
    terms = Terms.of(
        pa.array(['1d10t m.o.r.o.n STUUUPID!!! "$cum" Loser, ÉLAN 2024 well-known'])
    )
    expected = [
        "idiot",
        "moron",
        "stupid",
        "scum",
        "loser",
        "élan",
        "2024",
        "well-known",
    ]
    assert terms.plain.to_pylist() == expected
    assert terms.is_disguised.tolist() == [True] * 4 + [False] * 4


def test_features_match_hand_computed_values():
    (actual,) = features("YOU are a 1d10t!! grox snargly f**k why? a b c sTop")
    assert {name: value for name, value in actual.items() if value} == pytest.approx(
        {"n_words": 12, "capitals_rate": 1 / 12, "second_person_rate": 1 / 12}
        | {
            "exclaimed_rate": 1 / 12,
            "asked_rate": 1 / 12,
            "repeated_marks_rate": 1 / 12,
        }
        | {"masked_rate": 1 / 12, "mixed_case_rate": 1 / 12, "spelled_out_rate": 1 / 12}
        | {"disguised_rate": 2 / 12, "disguised_abuse_rate": 1 / 12}
        | {
            f"{lexicon}_{metric}": value
            for lexicon, weight, distance in [
                ("insult", 1, 3),
                ("learned_term", 4, 4),
                ("strong_term", 4, 4),
                ("learned_stem", 2, 5),
            ]
            for metric, value in [
                ("density", weight / 12),
                ("near_reader", weight / distance),
                *[(name, weight) for name in ("total", "strongest", "peak")],
            ]
        }
    )
    assert features("grox", fold=0)[0]["learned_term_total"] == 0


def test_features_match_reference_regardless_of_batching():
    rng = random.Random(1)
    choices = ["you", "idiot", "so", "be", "it"], [1, 2, 9, 9, 9]
    texts = [
        rng.choices(*choices, k=rng.choice([0, 1, 2, 30, 400])) for _ in range(120)
    ]
    for words, actual in zip(texts, features(*map(" ".join, texts))):
        insult_positions, pronoun_positions = (
            [n for n, w in enumerate(words) if w == term] for term in ("idiot", "you")
        )
        proximities = [
            1 / abs(insult_pos - pronoun_pos)
            for insult_pos in insult_positions
            for pronoun_pos in pronoun_positions
        ]
        assert actual["insult_density"] == len(insult_positions) / max(len(words), 1)
        assert actual["insult_peak"] == max(
            [0, *(words[n : n + 50].count("idiot") for n in insult_positions)]
        )
        assert actual["insult_near_reader"] == max(proximities, default=0)
        assert [actual] == features(" ".join(words))


def test_lexicon_weights_are_computed_out_of_fold(spark):
    rows = [
        (f"plain {'grox grox' * (n % 10 == 0)}", int(n % 10 == 0), n % 2)
        for n in range(100)
    ]
    examples_df = spark.createDataFrame(rows, "text string, label int, fold int")
    weights = dict(
        learn_lexicon(examples_df, 2, min_evidence=5, max_terms=10).collect()
    )
    assert set(weights) == {"grox", " grox"}
    assert weights["grox"][0] == 0 < weights["grox"][1] == weights["grox"][2]


def test_classifies_held_out_texts_correctly(spark, model):
    scored_rows = model.score(
        create_documents_df(
            spark, make_document_rows(map(planted, range(400, 600)), 400)
        )
    ).collect()
    assert [
        row.doc_id for row in scored_rows if (row.score >= 0.5) != (row.doc_id % 4 == 0)
    ] == []
    assert np.mean([row.score for row in scored_rows]) == pytest.approx(0.25, abs=0.03)
    assert (np.diff(model.calibration.predictions.toArray()) >= 0).all()
    assert sum(model.feature_importances().values()) == pytest.approx(1)


def test_edge_case_rows_are_scored_by_text_and_retained(spark, model, tmp_path):
    documents_df = create_documents_df(
        spark, make_edge_case_rows() + [(1, planted(1000), None, None)]
    )
    scored_rows = model.score(documents_df).collect()
    assert len(scored_rows) == len(make_edge_case_rows()) + 1 and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert len({row[1:] for row in scored_rows}) == len(
        {row.text_hash for row in scored_rows}
    )
    assert to_sorted_tuples(
        drop_toxic(documents_df, model).collect()
    ) == to_sorted_tuples(create_documents_df(spark, make_edge_case_rows()).collect())
    assert model.score(create_documents_df(spark, [])).isEmpty()

    model_dir = OutputDirectory(spark, str(tmp_path))
    model.save(model_dir)
    assert to_sorted_tuples(
        ToxicityModel.load(model_dir).score(documents_df).collect()
    ) == to_sorted_tuples(scored_rows)


@pytest.mark.parametrize(
    "labels, score", [([], 0), ([(0, 0)], 0), ([(0, 1), (1, 1)], 1)]
)
def test_single_class_or_empty_labels_produce_constant_score(spark, labels, score):
    documents_df = create_documents_df(
        spark, make_document_rows([generate_text(1, 20), None, "idiot"])
    )
    constant_model = ToxicityModel.train(documents_df, create_labels_df(spark, labels))
    assert [row.score for row in constant_model.score(documents_df).collect()] == [
        score
    ] * 3


def test_toxicity_report_recall_on_held_out_labels(
    spark, large_sample_dir, monkeypatch
):
    original_train = ToxicityModel.train
    train_ids = set()

    def train_and_record_ids(documents, labels):
        train_ids.update(row.doc_id for row in labels.collect())
        return original_train(documents, labels)

    monkeypatch.setattr(ToxicityModel, "train", train_and_record_ids)
    rows = jobs.toxicity_report(spark, large_sample_dir).collect()
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert row.predicted == (row.score >= 0.5) and not (
            row.held_out and row.doc_id in train_ids
        )
    labels_df = spark.read.parquet(f"{large_sample_dir}/labels.parquet")
    true_labels = dict(labels_df.select("doc_id", "toxic").collect())
    for label, min_recall in ((1, 0.85), (0, 0.98)):
        held_out_rows = [
            row for row in rows if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= min_recall

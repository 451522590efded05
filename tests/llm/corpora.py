"""Small synthetic corpora for the tests."""

import os
import random
import re
import string

import pyarrow as pa

SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)

# Column names that collide with the operators' internal columns or are awkward to reference.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "size",
    "text_hash",
    "offset",
    "group",
    "draw",
    "spans",
    "count",
    "a.b",
)

_SYLLABLES = "ka lo mi ne ru sa te vi bo da an er on st th".split()
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def vocabulary(name="piece_bpe_32k.model"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return (text or "").translate(_ASCII_LOWER)


def generate_words(rng, n_words):
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(seed, n_words):
    return " ".join(generate_words(random.Random(seed), n_words))


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = generate_words(
            rng, rng.randint(0, 1)
        )
    return words


def make_document_rows(texts, start_id=0):
    return [
        (doc_id, text, "en", f"s{doc_id % 3}")
        for doc_id, text in enumerate(texts, start_id)
    ]


def make_edge_case_rows():
    """Return rows covering nulls, empty and very long texts, special characters and duplicates."""
    return [
        (9000, None, None, None),
        (9001, "", "en", "s0"),
        (9002, " \t\r\n\x0b\x0c ", "en", None),
        (9003, "One", None, "s1"),
        (9004, "ONE", "en", "s1"),
        (
            9005,
            "Ünï cödé  ▁mark\x00nul 你好 😀\r\n\r\n<s> <|endoftext|> it's\n\n\nend ",
            "xx",
            "é",
        ),
        (9006, generate_text(1, 30_000), "en", "s2"),
        (9007, "x" * 3000, "en", "s2"),
        (9008, generate_text(2, 70), "en", "s0"),
        (9008, generate_text(2, 70), "en", "s0"),
        (9008, generate_text(3, 70), "en", "s0"),
        (None, generate_text(2, 70), "en", "s1"),
        (None, generate_text(4, 70), None, "s1"),
    ]


def table(rows):
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def create_documents_df(spark, rows):
    """Create a documents DataFrame with extra columns that test for name collisions."""
    arrow_table = table(rows)
    for name in CONFLICTING_COLUMNS:
        arrow_table = arrow_table.append_column(
            name, pa.array(["mine"] * len(rows), pa.string())
        )
    return spark.createDataFrame(arrow_table)


def to_sorted_tuples(rows):
    return sorted(map(tuple, rows), key=repr)

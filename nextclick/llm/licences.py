"""Recognise the licences that documents state, sentence by sentence, with built-in functions."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_sort,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    explode_outer,
    flatten,
    get,
    lit,
    lower,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from nextclick.functions.arrays import array_literal
from nextclick.llm.documents import text_or_empty, unpack, row_struct
from nextclick.llm.licence_rules import CATEGORIES, STANDARD_RULES, UNKNOWN, RuleSet

# A sentence ends with a stop that isn't part of an abbreviation, at a line without letters or
# digits, or before and after an SPDX line. Other line breaks only wrap it.
_SENTENCE_END = r"[.!?](?<!\b(?:v|ver|inc|ltd|co|e\.g)\.)[\"')]*\s|\n[^\p{L}\p{N}\n]*\n"
_SPDX_LINE = r"(spdx-license-identifier:[^\n]*)"

# What is replaced in a sentence before it is compared, in this order.
_NORMALISATION_RULES = (
    ("licenc", "licens"),
    ("©", " copyright "),
    (r"(?<=\d)\+", " or later "),
    (r"(?<!\d)\.|\.(?!\d)", " "),
    (r"[^\p{L}\p{N}.]+", " "),
)


def scan_licences(documents: DataFrame, book: RuleSet = STANDARD_RULES) -> DataFrame:
    """Add what each document says about its licence, in one pass without a shuffle.

    A text is cut into sentences. These are normalised and mapped to the identifiers of known
    licence sentences, or else, if they hold a legal keyword, to ``unknown``. The rules are then
    matched, in order, against that sequence. So a licence isn't taken for granted if it is only
    mentioned, denied, given for a part such as a photo, or quoted with a foreign clause inside.

    The added columns are ``sentence_ids`` (the sequence), ``licences`` (distinct and sorted, SPDX
    names where there are any), ``category`` and ``unknown_sentences``, to review. The category is
    the most restrictive that applies. It is ``none`` without legal text, ``unknown`` for legal text
    that matches no rule, and at least that after a denial or an SPDX term that no rule names.

    A null or empty text has no licence, and a long one is scanned in full. Every row is scanned on
    its own, whatever its id, and a repeated notice counts once. Further columns pass through
    unless they have the name of an added one. No rows give no rows.
    """
    rows = documents.select(row_struct(), lower(text_or_empty()).alias("text"))
    rows = _with_column_evaluated_once(
        rows, "legal", _extract_legal_sentences(col("text"), book)
    )
    rows = rows.withColumn("sentence_ids", flatten("legal.ids"))
    rows = _with_column_evaluated_once(
        rows, "matched", _match_rules(col("sentence_ids"), book)
    )

    proper = F.filter("matched", lambda rule: ~rule.fallback)
    has_licence = exists(proper, lambda rule: rule.licence.isNotNull())
    counting = when(has_licence, proper).otherwise(col("matched"))
    strictest = get(
        array_literal(CATEGORIES, "string"), array_max(counting["strictness"])
    )
    otherwise = when(size("legal") > 0, UNKNOWN).otherwise("none")
    unknown = F.filter("legal", lambda entry: array_contains(entry.ids, UNKNOWN))
    added = {
        "licences": array_sort(array_distinct(array_compact(counting["licence"]))),
        "category": coalesce(strictest, otherwise),
        "unknown_sentences": unknown["sentence"],
    }
    return unpack(rows.withColumns(added), "sentence_ids", *added)


def _with_column_evaluated_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column through a generator, so that no later step or filter computes it again."""
    return rows.withColumn(name, explode_outer(array(value)))


def _extract_legal_sentences(text: Column, book: RuleSet) -> Column:
    """Each normalised ``sentence`` of a lower-case text that is legal text, with its ``ids``."""

    def has_keyword(passage: Column) -> Column:
        return reduce(operator.or_, map(passage.contains, book.keywords), lit(False))

    def may_be_legal(passage: Column) -> Column:
        return reduce(operator.or_, map(passage.rlike, book.cues), has_keyword(passage))

    def normalise(sentence: Column) -> Column:
        for pattern, replacement in _NORMALISATION_RULES:
            sentence = regexp_replace(sentence, pattern, replacement)
        return trim(sentence)

    def prepare(sentence: Column) -> Column:
        return struct(
            normalise(sentence).alias("sentence"), has_keyword(sentence).alias("keyed")
        )

    def identify(entry: Column) -> Column:
        return entry.withField("ids", _match_sentence_ids(entry.sentence, book))

    sentences = split(regexp_replace(text, _SPDX_LINE, "\n\n$1\n\n"), _SENTENCE_END)
    tried = transform(transform(F.filter(sentences, may_be_legal), prepare), identify)
    legal = F.filter(
        tried, lambda entry: entry.keyed | ~array_contains(entry.ids, UNKNOWN)
    )
    return when(may_be_legal(text), legal).otherwise(array())


def _match_sentence_ids(sentence: Column, book: RuleSet) -> Column:
    def tests(patterns: dict[str, str]) -> list[Column]:
        return [
            when(sentence.rlike(pattern), name) for name, pattern in patterns.items()
        ]

    found = coalesce(*tests(book.overrides), concat_ws(",", *tests(book.sentences)))
    return split(regexp_replace(found, "^$", UNKNOWN), ",")


def _match_rules(ids: Column, book: RuleSet) -> Column:
    """The rules that match a sequence of identifiers. Each replaces its sentences by its mark."""
    rules = array_literal(
        [
            {
                "licence": rule.licence,
                "strictness": CATEGORIES.index(rule.category),
                "fallback": rule.fallback,
                "sequence": "".join(f"<{name}>" for name in rule.sentences),
                "mark": f"[{number}]",
            }
            for number, rule in enumerate(book.rules)
        ],
        "struct<licence string, strictness int, fallback boolean, sequence string, mark string>",
    )
    matched = aggregate(
        rules,
        concat(lit("<"), array_join(ids, "><"), lit(">")),
        lambda sequence, rule: replace(sequence, rule.sequence, rule.mark),
        lambda marked: F.filter(rules, lambda rule: marked.contains(rule.mark)),
    )
    return when(size(ids) > 0, matched).otherwise(array())

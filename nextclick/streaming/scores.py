"""Streaming top-k recommendations from scored user-product pairs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from nextclick.arrow_steps import Columns, map_batches
from nextclick.config import TOP_K
from nextclick.operators.ranking import filter_valid_scores
from nextclick.session import ROCKSDB_STATE_STORE_SETTINGS, default_settings
from nextclick.sources.keyed_table import KeyedTable
from nextclick.sources.output import OutputDirectory
from nextclick.streaming.live_table import LiveTable, keep_current
from nextclick.streaming.state import fold_by_user

_PAIR_SCHEMA = "userid string, product_id string, score double"
_TOP_K_STATE_SCHEMA = "pred array<string>, scores array<double>"
_RANKING_SORT_KEYS = [
    ("userid", "ascending"),
    ("score", "descending"),
    ("product_id", "ascending"),
]


def best_products(
    scores: DataFrame,
    output: OutputDirectory,
    k: int = TOP_K,
    trigger_interval: str | None = None,
) -> LiveTable:
    """Maintain each user's top ``k`` products (``pred``) and their ``scores``, highest first.

    A pair's score never decreases, so an evicted product can re-enter the top ``k`` only with a new,
    higher score. The state therefore needs just ``k`` pairs per user. Each micro-batch looks up its
    own users in the state store and upserts only those whose top ``k`` has changed.
    """
    schema = f"userid string, {_TOP_K_STATE_SCHEMA}"
    table = KeyedTable(output.spark, output.path("best_products"), schema, ["userid"])
    cast_exprs = (
        "string(userid) AS userid",
        "string(product_id) AS product_id",
        "double(score) AS score",
    )
    pairs = map_batches(
        filter_valid_scores(scores).selectExpr(*cast_exprs),
        partial(_select_top_k_per_batch, k),
        _PAIR_SCHEMA,
    )
    changed_users = fold_by_user(
        pairs, partial(_update_top_k_state, k), _TOP_K_STATE_SCHEMA
    ).filter("sign = 1")
    with default_settings(output.spark, ROCKSDB_STATE_STORE_SETTINGS):
        return keep_current(changed_users, table, table.upsert, trigger_interval)


def _select_top_k_per_batch(
    k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield each Arrow batch's top ``k`` pairs per user, to shuffle fewer rows for skewed users."""
    for batch in batches:
        grouped = pa.table(batch).group_by(["userid", "product_id"], use_threads=False)
        max_scores = grouped.aggregate([("score", "max")]).rename_columns(
            {"score_max": "score"}
        )
        ranked = max_scores.sort_by(_RANKING_SORT_KEYS)
        is_top_k = np.ones(len(max_scores), bool)
        is_top_k[k:] = pc.not_equal(ranked["userid"][k:], ranked["userid"][:-k])
        top_pairs = ranked.filter(is_top_k)
        yield {
            name: top_pairs[name].combine_chunks() for name in top_pairs.column_names
        }


def _update_top_k_state(k: int, held: tuple | None, arrived: Iterable[tuple]) -> tuple:
    scores = dict(zip(*held)) if held else {}
    for product, score in arrived:
        scores[product] = max(score, scores.get(product, score))
    pred = sorted(scores, key=lambda product: (-scores[product], product))[:k]
    return pred, [scores[product] for product in pred]

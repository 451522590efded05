"""Parse log rows into events with click details and history/label window flags."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    posexplode,
    when,
)

from nextclick.config import DEFAULT_RULES, LogRules
from nextclick.functions import cleaning, payload


def _payload_value_at(position: int) -> Column:
    return payload.entry_value(payload.entry_at(col("eventbody"), position))


def _product(rules: LogRules) -> Column:
    return payload.extract_validated_value(
        col("eventbody"), rules.product_entry, rules.product_pattern, rules.module_entry
    )


def _period_flags(rules: LogRules) -> dict[str, Column]:
    logdate = col("logdate")
    in_history = logdate < rules.cutoff
    in_label_window = logdate >= rules.cutoff
    if rules.history_days is not None:
        in_history &= logdate >= rules.cutoff_plus(-rules.history_days)
    if rules.label_days is not None:
        in_label_window &= logdate < rules.cutoff_plus(rules.label_days)
    return {"in_history": in_history, "in_label_window": in_label_window}


def parse_events(log: DataFrame, rules: LogRules = DEFAULT_RULES) -> DataFrame:
    """Add the columns that downstream operators need. Supports batch and streaming DataFrames.

    ``module`` and ``product_id`` come from the payload and are null if it is short or malformed.
    ``is_click`` is never null. ``in_history`` and ``in_label_window`` are null if logdate is null.
    Filters on the three flags are pushed down to the scan as predicates on eventname and logdate.
    """
    module = col("_module")
    is_shop_module = coalesce(module.isin(*rules.shop_modules), lit(False))
    parsed_cols = {
        "module": when(module.startswith(rules.module_prefix), module),
        "product_id": _product(rules),
        "is_click": col("eventname").eqNullSafe(rules.click_event) & is_shop_module,
    }
    with_module = log.withColumn("_module", _payload_value_at(rules.module_entry))
    return with_module.withColumns(parsed_cols | _period_flags(rules)).drop("_module")


def parse_json_events(
    log: DataFrame, cutoff: str, click_type: str = "click", item_key: str = "k"
) -> DataFrame:
    """Parse a log with ``ts``, ``user_id``, ``event_type`` and JSON ``props`` into events.

    The product id is the integer under ``item_key``. The output has all the columns needed to
    compute labels, popularity and metrics.
    """
    # from_json ignores trailing content, so wrap props in an array and append a sentinel. The
    # sentinel is the second element only if props is exactly one JSON value.
    sentinel = uuid.uuid4().hex
    values = from_json(
        concat(lit("["), "props", lit(f', {{"{sentinel}": true}}]')),
        f"array<struct<`{item_key}`: bigint, `{sentinel}`: boolean>>",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    is_valid_json = get(values, 1)[sentinel]
    cutoff_ts = lit(cutoff).cast(log.schema["ts"].dataType)
    return log.select(
        col("user_id").alias("userid"),
        when(is_valid_json, get(values, 0)[item_key]).alias("product_id"),
        col("event_type").eqNullSafe(click_type).alias("is_click"),
        (col("ts") < cutoff_ts).alias("in_history"),
        (col("ts") >= cutoff_ts).alias("in_label_window"),
    )


def filter_user_history(events: DataFrame) -> DataFrame:
    """Return history events with a non-null ``userid``."""
    return events.filter(col("in_history") & col("userid").isNotNull())


def filter_product_clicks(events: DataFrame) -> DataFrame:
    """Return clicks with a non-null ``product_id``, including those without a user."""
    return events.filter(col("is_click") & col("product_id").isNotNull())


def explode_payload(log: DataFrame) -> DataFrame:
    """Explode to one row per payload entry, adding ``pos``, ``entry_key`` and ``entry_value``."""
    entry = col("_entry")
    return (
        log.select(
            "*", posexplode(payload.entries(col("eventbody"))).alias("pos", "_entry")
        )
        .withColumn("entry_key", payload.entry_key(entry))
        .withColumn("entry_value", payload.entry_value(entry))
        .drop("_entry")
    )


def with_payload_status(log: DataFrame, rules: LogRules = DEFAULT_RULES) -> DataFrame:
    """Add ``module_status`` and ``product_status``, which explain the payload parsing result."""
    module = col("_module")
    module_status = (
        when(module.isNull(), "absent")
        .when(module.isin(*rules.shop_modules), "shop")
        .when(module.startswith(rules.module_prefix), "other")
        .otherwise("foreign")
    )
    product_status = (
        when(
            module.isNull() | _payload_value_at(rules.product_entry).isNull(), "absent"
        )
        .when(_product(rules).isNotNull(), "valid")
        .otherwise("invalid")
    )
    return (
        log.withColumn("_module", _payload_value_at(rules.module_entry))
        .withColumns({"module_status": module_status, "product_status": product_status})
        .drop("_module")
    )


def with_clean_devices(log: DataFrame) -> DataFrame:
    """Clean ``nettype`` and ``uaos``, and add ``net_group``, which groups rare network types."""
    nettype = cleaning.clean_nettype(col("nettype"))
    net_group = cleaning.collapse_other_categories(
        nettype, cleaning.COMMON_NETWORKS, cleaning.OTHER_NETWORK
    )
    uaos = cleaning.clean_uaos(col("uaos"))
    return log.withColumns({"nettype": nettype, "net_group": net_group, "uaos": uaos})

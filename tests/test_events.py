"""Tests for payload parsing, city normalization, title rules and temporal splits.

All inputs, including the malformed ones, are synthetic.
"""

import pytest
from pyspark.sql.functions import col

from nextclick.config import LogRules
from nextclick.functions.cleaning import event_hour
from nextclick.operators.cities import resolve_cities
from nextclick.operators.events import (
    parse_events,
    parse_json_events,
    with_clean_devices,
)
from nextclick.operators.titles import with_matching_rules
from nextclick.plans import preparation
from nextclick.sources.tables import LOG_COLUMNS, LookupTables, read_table
from tests.made_up import A, payload

BEST_MODULE = "hczoi_good_best"


def truncate_payload(n_entries):
    return "\x02".join(payload().split("\x02")[:n_entries])


def parse_event_bodies(spark, bodies, eventname="h320057", rules=LogRules()):
    rows = [(body, eventname, 20200401) for body in bodies]
    log = spark.createDataFrame(rows, "eventbody string, eventname string, logdate int")
    events = parse_events(log, rules).collect()
    return {row.eventbody: (row.module, row.product_id, row.is_click) for row in events}


def test_module_and_product_are_parsed_by_position(spark):
    expected = {
        payload(): (BEST_MODULE, A, True),
        payload(product="0" * 11): (BEST_MODULE, "0" * 11, True),
        payload(product="1" * 14): (BEST_MODULE, "1" * 14, True),
        payload(product="1" * 10): (BEST_MODULE, None, True),
        payload(product="1" * 15): (BEST_MODULE, None, True),
        payload(product=A + "x"): (BEST_MODULE, None, True),
        payload(product=A + "\n"): (BEST_MODULE, None, True),
        payload(product="٢" * 12): (BEST_MODULE, None, True),
        payload(product=""): (BEST_MODULE, None, True),
        payload(product=None): (BEST_MODULE, None, True),
        payload(product=A + "\x03extra"): (BEST_MODULE, A, True),
        payload(module=BEST_MODULE + "\x03extra"): (BEST_MODULE, A, True),
        payload(module="hczoi_banner"): ("hczoi_banner", A, False),
        payload(module="home"): (None, A, False),
        payload(module=""): (None, A, False),
        payload(module=None): (None, None, False),
        "line\nbreak" + "x" * 50_000 + payload(): (BEST_MODULE, A, True),
        truncate_payload(4): (BEST_MODULE, None, True),
        truncate_payload(3): (None, None, False),
        f"k\x03{BEST_MODULE}": (None, None, False),
        "": (None, None, False),
        None: (None, None, False),
    }
    assert parse_event_bodies(spark, expected) == expected


@pytest.mark.parametrize("eventname", ["H320057", "h320057 ", None])
def test_click_requires_exact_event_code(spark, eventname):
    assert parse_event_bodies(spark, [payload()], eventname) == {
        payload(): (BEST_MODULE, A, False)
    }


def test_parses_events_with_custom_log_rules(spark):
    rules = LogRules(
        click_event="tap",
        module_entry=0,
        module_prefix="aisle.",
        shop_modules=("aisle.toys",),
        product_entry=1,
        product_pattern="T-[0-9]+|B",
    )
    body = "m\x03aisle.toys\x02p\x03T-7"
    assert parse_event_bodies(spark, [body], "tap", rules) == {
        body: ("aisle.toys", "T-7", True)
    }


@pytest.mark.parametrize(
    "options", [{"cutoff": 20200431}, {"cutoff": 202041}, {"module_entry": 6}]
)
def test_invalid_log_rules_are_rejected(options):
    with pytest.raises(ValueError):
        LogRules(**options)


def test_city_suffix_removal_and_alias_lookup_are_mutually_exclusive(spark, worked_dir):
    expected = {
        "甲城市": ("甲城", "suffix", 1),
        "甲城市市": ("甲城市", "suffix", 4),
        "Jia": ("甲城", "alias", 1),
        "Ding": ("丁城", "alias", 4),
        "Jia市": ("Jia", "suffix", 4),
        "Yi市": ("Yi", "suffix", 4),
        "jia": ("jia", "unchanged", 4),
        "戊城": ("戊城", "unchanged", 3),
        None: (None, "unchanged", 4),
    }
    cities = spark.createDataFrame(
        [(name, name) for name in expected], "raw string, city string"
    )
    lookups = LookupTables.read(spark, worked_dir)
    resolved = resolve_cities(
        cities, lookups.city_aliases, lookups.tier_lists
    ).collect()
    assert len(resolved) == len(expected)
    assert {row[0]: row[1:] for row in resolved} == expected


def test_title_rules_match_at_character_positions(spark, worked_dir):
    expected = {
        "综合意外险": ["accident", "long"],
        "境内旅游意外险": ["accident", "long", "travel"],
        "旅游意外保险": ["long"],
        "意外": [],
        "😀😀旅游": ["travel"],
        "意外😀": ["accident"],
        "母女驾车": ["car", "women"],
        " 上海": [],
        "5%.*": ["sale"],
        "5%ab": [],
        "": [],
        None: [],
    }
    rules = read_table(spark, worked_dir, "title_rules")
    rules = rules.union(
        spark.createDataFrame([("long", "", 5), ("never", "意", 0)], rules.schema)
    )
    titles = spark.createDataFrame([(title,) for title in expected], "title string")
    assert dict(with_matching_rules(titles, rules).collect()) == expected


def test_device_cleaning_is_idempotent(spark, messy_dir):
    cleaned = with_clean_devices(read_table(spark, messy_dir, "train_log"))
    assert with_clean_devices(cleaned).collect() == cleaned.collect()


def test_event_hour_is_null_for_invalid_timestamps(spark):
    expected = {
        "2020-02-29 23:59:59": "2020-02-29 23",
        "2020-03-08 02:30:00": "2020-03-08 02",
        "2021-02-29 10:00:00": None,
        "2020-04-01 10:00:60": None,
        "2020-04-01T10:00:00": None,
        "2020-04-01": None,
    }
    times = spark.createDataFrame([(time,) for time in expected], "time string")
    assert dict(times.select("time", event_hour(col("time"))).collect()) == expected


def test_temporal_split_with_bounded_periods_counts_all_rows(
    spark, worked_dir, tmp_path
):
    rules = LogRules(history_days=11, label_days=3)
    summary = preparation.temporal_split(spark, worked_dir, str(tmp_path), rules)
    train = summary.filter("dataset = 'train'").select("period", "n_rows")
    assert dict(train.collect()) == {"history": 3, "label": 3, "outside": 7}
    history = spark.read.parquet(f"{tmp_path}/train_history")
    assert history.columns == list(LOG_COLUMNS)
    assert sorted(row.logdate for row in history.collect()) == [
        20200410,
        20200411,
        20200420,
    ]


def test_enrich_log_preserves_source_columns(spark, worked_dir, tmp_path):
    preparation.enrich_log(spark, worked_dir, str(tmp_path))
    enriched = spark.read.parquet(f"{tmp_path}/enriched_log").filter(
        "dataset = 'train'"
    )
    source = enriched.withColumn("city", col("raw_city")).select(*LOG_COLUMNS)
    assert source.collect() == read_table(spark, worked_dir, "train_log").collect()


def test_product_id_is_parsed_only_from_valid_json_objects(spark):
    # Synthetic examples of malformed props.
    malformed = [
        '{"k":5} junk',
        '{"k":5}{"k":6}',
        '{"k":5,"x":NaN}',
        '{"k":5},{"k":6}]',
        '{"k":5}]',
    ]
    malformed += ['{"k":5,}', '{"k":5,"x":[Infinity]}', '{"k":5', '[{"k":5}]']
    valid = [' {"k": 5}\n', '{"x": {"k": [1]}, "k": 5, "y": "NaN}"}']
    log = spark.createDataFrame(
        [(text, text) for text in malformed + valid], ["user_id", "props"]
    )
    events = parse_json_events(
        log.selectExpr("*", "now() AS ts", "'' AS event_type"), "2024-01-21"
    )
    expected = dict.fromkeys(malformed) | dict.fromkeys(valid, 5)
    assert dict(events.select("userid", "product_id").collect()) == expected

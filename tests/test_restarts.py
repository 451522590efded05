"""Tests for incremental input and restart recovery in streaming and refresh jobs."""

import random
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException
from nextclick.operators.events import parse_events
from nextclick.plans import users, users_sql
from nextclick.sources import files, shards
from nextclick.sources.output import OutputDirectory
from nextclick.sources.tables import read_table, stream_table
from nextclick.streaming.clicks import stream_top_products
from nextclick.streaming.feature_store import FeatureStore
from tests.compare import assert_equals_sql, assert_same_rows
from tests.made_up import A, B, click, make_edge_case_tables, write_table, write_tables


@contextmanager
def stop_after_writing(table):
    """Inject a failure after a new table version is written but before the job commits it."""
    mark_complete = files.mark_complete

    def mark_and_fail(spark, directory):
        mark_complete(spark, directory)
        if f"/{table}/" in directory:
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "mark_complete", mark_and_fail)
        with pytest.raises(
            (InterruptedError, StreamingQueryException), match="by the test"
        ):
            yield


def write_shard(root, dataset, shard):
    lines = [
        row[3]
        for row in make_edge_case_tables()["log_lines"]
        if row[1:3] == (dataset, shard)
    ]
    (root / dataset).mkdir(parents=True, exist_ok=True)
    (root / dataset / shard).write_bytes("\n".join(lines).encode())


def test_running_stream_picks_up_new_files(spark, tmp_path):
    def add_click_file(name, product, n_clicks):
        rows = [click("u", 20200401, product)] * n_clicks
        write_table(tmp_path / f"train_log.parquet/_{name}", "train_log", rows)
        (tmp_path / f"train_log.parquet/_{name}").rename(
            tmp_path / f"train_log.parquet/{name}"
        )

    def get_top_product():
        stream.queries[0].processAllAvailable()
        return stream.read().filter("scope = 'all'").first()[2:]

    add_click_file("first", A, 2)
    events_df = parse_events(stream_table(spark, str(tmp_path), "train_log"))
    stream = stream_top_products(
        events_df, OutputDirectory(spark, f"{tmp_path}/out"), 1, "1 second"
    )
    try:
        assert get_top_product() == (A, 2)
        add_click_file("second", B, 3)
        assert get_top_product() == (B, 3)
    finally:
        stream.stop()


def test_interrupted_refresh_merges_each_shard_exactly_once(spark, messy_dir, tmp_path):
    output = OutputDirectory(spark, f"{tmp_path}/out")
    shard_dir = f"{tmp_path}/train"
    store = FeatureStore(output, read_table(spark, messy_dir, "title_rules"))
    store.start_from(read_table(spark, messy_dir, "train_log"))
    initial_rows = store.read().collect()

    write_shard(tmp_path, "train", "000001_0")
    with stop_after_writing("user_features"):
        store.merge_new_shards(shard_dir)
    assert_same_rows(store.read().collect(), initial_rows)

    write_shard(tmp_path, "train", "000000_0")
    assert store.merge_new_shards(shard_dir, shards_per_merge=1) == [
        "000000_0",
        "000001_0",
    ]
    assert store.merge_new_shards(shard_dir) == []

    no_log_dir = write_tables(tmp_path / "data", {})
    refreshed_df = users.refresh_user_features(
        spark, no_log_dir, output.root, shard_folder=shard_dir
    )
    assert_equals_sql(refreshed_df, messy_dir, users_sql.REFRESH_USER_FEATURES)

    write_shard(tmp_path, "test", "000000_0")
    with pytest.raises(ValueError, match="000000_0"):
        store.merge_new_shards(f"{tmp_path}/test")
    merged_shard = tmp_path / "train/000001_0"
    merged_shard.write_bytes(merged_shard.read_bytes().replace(b"guest", b"ghost"))
    with pytest.raises(ValueError, match="000001_0"):
        store.merge_new_shards(shard_dir)


def test_refresh_from_log_lines_table_is_idempotent(
    spark, messy_dir, tmp_path, request
):
    users.refresh_user_features(spark, messy_dir, str(tmp_path))
    request.getfixturevalue("as_if_large")
    rerun_df = users.refresh_user_features(spark, messy_dir, str(tmp_path))
    assert_equals_sql(rerun_df, messy_dir, users_sql.REFRESH_USER_FEATURES)

"""Test that incremental batches skip previously stored user data and write only changed users."""

from contextlib import contextmanager

import pyarrow as pa
import pyarrow.parquet as pq

from nextclick.operators.events import parse_events
from nextclick.plans import users, users_sql
from nextclick.sources.output import OutputDirectory
from nextclick.sources.tables import stream_table
from nextclick.streaming import hit_rate
from tests.compare import assert_equals_sql, assert_same_rows
from tests.made_up import A, B, C, D, click, write_table
from tests.test_restarts import stop_after_writing, write_shard


@contextmanager
def unreadable(*folders):
    """Temporarily corrupt the Parquet files under ``folders`` so that any read fails."""
    backups = {
        path: path.read_bytes()
        for folder in folders
        for path in folder.rglob("*.parquet")
    }
    assert backups
    for path, content in backups.items():
        path.write_bytes(b"?" * len(content))
    yield
    for path, content in backups.items():
        path.write_bytes(content)


def read_last_written_users(table_dir):
    return sorted(pq.read_table(max(table_dir.iterdir()))["userid"].to_pylist())


def test_published_lists_are_read_once_and_can_arrive_after_clicks(spark, tmp_path):
    output = OutputDirectory(spark, f"{tmp_path}/out")
    (tmp_path / "out/lists").mkdir(parents=True)

    def process_batch(userid, pred, clicks):
        recommendations = pa.table({"userid": [userid], "pred": [pred]})
        pq.write_table(recommendations, tmp_path / f"out/lists/{userid}.parquet")
        write_table(tmp_path / f"holdout_log.parquet/{userid}", "holdout_log", clicks)
        events = parse_events(stream_table(spark, str(tmp_path), "holdout_log"))
        published = output.stream_table("lists", hit_rate.PUBLISHED_SCHEMA)
        return hit_rate.stream_hit_rate(events, published, output).result().collect()

    clicks = [
        click("u", 20200423, A),
        click("v", 20200422, C),
        click("unlisted", 20200425, A),
    ]
    assert process_batch("u", [A, B], clicks) == [(20200423, 1, 1, 1.0)]
    with unreadable(tmp_path / "out/lists"):
        updated_rates = process_batch(
            "v", [A, B], [click("u", 20200421, A), click("u", 20200424, D)]
        )
    assert_same_rows(
        updated_rates,
        [
            (20200421, 1, 1, 1.0),
            (20200422, 2, 1, 0.5),
            (20200423, 2, 1, 0.5),
            (20200424, 2, 1, 0.25),
        ],
    )


def test_refresh_does_not_read_existing_journal_or_user_features(
    spark, messy_dir, tmp_path
):
    def refresh():
        output_dir = f"{tmp_path}/out"
        shard_dir = f"{tmp_path}/train"
        return users.refresh_user_features(
            spark, messy_dir, output_dir, shard_folder=shard_dir
        )

    with stop_after_writing("journal"):
        refresh()
    assert {row.status for row in refresh().collect()} == {"unchanged"}

    for shard in ("000000_0", "000001_0"):
        write_shard(tmp_path, "train", shard)
    with unreadable(tmp_path / "out/journal", tmp_path / "out/user_features"):
        result = refresh()
    changed_rows = result.filter("status != 'unchanged'").collect()
    written_users = read_last_written_users(tmp_path / "out/user_features")
    assert written_users == sorted(row.userid for row in changed_rows)

    # Remove the merged_shards completion marker to simulate a crash right after the stream ends.
    (max((tmp_path / "out/merged_shards").iterdir()) / "_COMPLETE").unlink()
    assert_equals_sql(refresh(), messy_dir, users_sql.REFRESH_USER_FEATURES)

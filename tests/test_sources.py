"""Tests for shard files, the recommendations CSV and keyed tables."""

import csv
import json

import pytest

from nextclick.plans import encoding, evaluation, preparation
from nextclick.sources import shards
from nextclick.sources.output import OutputDirectory
from tests.compare import assert_same_rows
from tests.made_up import A, click, line, make_edge_case_tables


def test_ingest_loads_plain_shards_and_quarantines_malformed_lines(spark, tmp_path):
    # The malformed lines are synthetic.
    row = click(" u1", 20200401, A, title='"a\\b"\r', lat=1.5)
    truncated_line = line(row)[:30]
    bad_number_line = line(row, lat="1,5")
    for name, lines in {
        "train/000000_0": [line(row), "", line(row), truncated_line],
        "train/a b+c%20[1]": [bad_number_line, line(row, title="")],
        "train/_unfinished": [line(row)],
        "test/007": [line(row, userid="\\N")],
    }.items():
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("\n".join(lines).encode())

    output_dir = tmp_path / "out"
    for _ in range(2):
        events_df = preparation.ingest_log_shards(
            spark, "unused", str(output_dir), str(tmp_path / "in")
        )
    assert_same_rows(
        events_df.select("dataset", "shard", "userid", "title", "lat").collect(),
        [
            ("train", "000000_0", " u1", row["title"], 1.5),
            ("train", "000000_0", " u1", row["title"], 1.5),
            ("train", "a b+c%20[1]", " u1", None, 1.5),
            ("test", "007", None, row["title"], 1.5),
        ],
    )
    assert_same_rows(
        shards.select_quarantined(
            shards.read_ingested(OutputDirectory(spark, str(output_dir)))
        ).collect(),
        [
            ("train", "000000_0", "bad_fields", truncated_line),
            ("train", "a b+c%20[1]", "bad_numbers", bad_number_line),
        ],
    )
    report = json.loads((output_dir / "report.json").read_text())
    assert report == {"valid_lines": 4, "bad_fields": 1, "bad_numbers": 1}


@pytest.mark.usefixtures("as_if_large")
def test_write_shards_preserves_names_and_line_order(spark, tmp_path):
    rows = [
        (n, "train", "a/b=c %" if n % 5 == 0 else "001", f"line {n}")
        for n in range(500)
    ]
    schema = "line_id bigint, dataset string, shard string, raw_line string"
    shards.write_shards(spark.createDataFrame(rows[::-1], schema), f"{tmp_path}/in")
    part_files = sorted(tmp_path.glob("in/dataset=train/shard=001/part-*"))
    assert len(part_files) > 1
    written_lines = "".join(
        part_file.read_text() for part_file in part_files
    ).splitlines()
    assert written_lines == [row[3] for row in rows if row[2] == "001"]
    assert_same_rows(
        shards.read_lines(spark, [f"{tmp_path}/in"]).collect(), [r[1:] for r in rows]
    )


def test_edge_case_ids_round_trip_through_recommendations_csv(spark, tmp_path):
    ids = [
        "",
        " ",
        " a ",
        "007",
        "a,b",
        'a"b',
        '"',
        "a\\",
        "\\N",
        "#a",
        "a\nb",
        "a\r\nb",
        "userid",
    ]
    rows = [(raw_id, raw_id, None) for raw_id in ids]
    df = spark.createDataFrame(rows, "userid string, pred1 string, pred2 string")
    written_df = OutputDirectory(spark, str(tmp_path)).write_recommendations(df)
    assert_same_rows(written_df.collect(), rows)

    csv_rows = []
    for part_file in tmp_path.glob("recommendations/part-*"):
        with part_file.open(newline="") as file:
            header, *records = csv.reader(file)
        assert header == df.columns
        csv_rows += records
    assert_same_rows(csv_rows, [(raw_id, raw_id, "") for raw_id in ids])


def test_rerun_overwrites_only_its_own_output(spark, messy_dir, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    evaluation.write_recommendations(spark, messy_dir, str(tmp_path))
    written_df = evaluation.write_recommendations(spark, messy_dir, str(tmp_path))
    user_ids = [row.userid for row in written_df.collect()]
    assert len(user_ids) == len(set(user_ids))
    assert json.loads((tmp_path / "report.json").read_text()) == {
        "users_written": len(user_ids)
    }
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_write_table_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "users").mkdir()
    (tmp_path / "users/notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        OutputDirectory(spark, str(tmp_path)).write_table("users", spark.range(1))
    assert (tmp_path / "users/notes.txt").read_text() == "keep"


def test_category_encoding_round_trips(spark, messy_dir, tmp_path):
    encoded_df = encoding.encode_log_categories(spark, messy_dir, str(tmp_path))
    dictionary_df = spark.read.parquet(f"{tmp_path}/dictionaries")
    columns = encoding.CODED_COLUMNS
    assert_same_rows(
        encoding.decode_log_categories(
            spark, "unused", encoded_df, dictionary_df
        ).collect(),
        [
            [dataset, row["userid"], row["eventtime"]]
            + ["\\N" if row[name] is None else row[name] for name in columns]
            for dataset in ("train", "test")
            for row in make_edge_case_tables()[f"{dataset}_log"]
        ],
    )

"""End-to-end tests from logs to recommendations, run through the CLI."""

import json
from statistics import mean

import pytest

from nextclick import cli
from nextclick.models.settings import BoostingSettings
from nextclick.sources import shards
from tests.made_up import make_synthetic_product_id, view, write_table, write_tables

FAST_SETTINGS = BoostingSettings(trees=2, max_depth=6, feature_share=1)


def compute_synthetic_hit_rate(rows):
    assert sorted(row.userid for row in rows) == sorted(f"t{i}" for i in range(40))
    hit_rates = []
    for row in rows:
        labels = {
            make_synthetic_product_id(3 * (int(row.userid[1:]) % 4) + n)
            for n in range(3)
        }
        hit_rates.append(len(labels & {row.pred1, row.pred2, row.pred3}) / 3)
    return mean(hit_rates)


def read_recommendations(spark, output_dir):
    return spark.read.csv(f"{output_dir}/recommendations", header=True).collect()


def read_report(output_dir):
    return json.loads((output_dir / "report.json").read_text())


def fail_if_called(*_, **__):
    raise InterruptedError("stopped by the test")


@pytest.fixture
def command(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda: spark)

    def run_cli(*args, **options):
        cli_options = {"output": tmp_path / "out", **options}
        cli.main([*args, *[f"--{name}={value}" for name, value in cli_options.items()]])

    return run_cli


def test_recommend_command_end_to_end(spark, planted_dir, tmp_path, command):
    log_paths = {
        dataset: f"{planted_dir}/{dataset}_log.parquet" for dataset in ("train", "test")
    }
    command("recommend", **log_paths, lookups=planted_dir)
    assert (
        compute_synthetic_hit_rate(read_recommendations(spark, tmp_path / "out")) >= 0.9
    )
    assert read_report(tmp_path / "out")["out_of_fold_hit_rate"] >= 0.9

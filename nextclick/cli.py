"""Command-line interface."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from nextclick.config import DEFAULT_RULES, LogRules
from nextclick.models.learners import Learner, standard_learners
from nextclick.models.settings import DEFAULT_BOOSTING, BoostingSettings
from nextclick.plans.recommending import recommend_from_folders, recommend_from_logs
from nextclick.plans.registry import discover_jobs
from nextclick.scratch import scratch_scope
from nextclick.session import get_session
from nextclick.sources import files
from nextclick.sources.output import OutputDirectory
from nextclick.sources.tables import LookupTables, union_logs

_LOOKUP_HELP = (
    "folder with city_aliases.parquet, tier_lists.parquet and title_rules.parquet"
)
_LEARNER_HELP = "a classifier to train instead of boosted trees"
_OTHER_LEARNERS = ("forest", "logistic")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("nextclick").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    if args.command is None:
        summaries = {
            name: inspect.getdoc(job).splitlines()[0]
            for name, job in discover_jobs().items()
        }
        print("\n".join(f"{name:<30}{summary}" for name, summary in summaries.items()))
        return
    spark = get_session()
    with scratch_scope(spark):
        args.command(spark, args)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--output", required=True, help="folder for the job's outputs")
    common.add_argument(
        "--cutoff", type=date, help="first day of the label window, as yyyyMMdd"
    )
    common.add_argument("--settings", help="JSON file of click model settings")

    parser = argparse.ArgumentParser(
        prog="nextclick", description="Recommend from click logs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    recommend_cmd = subparsers.add_parser(
        "recommend", parents=[common], help="the main job, from Parquet"
    )
    recommend_cmd.add_argument(
        "--train", required=True, help="Parquet log to learn from"
    )
    recommend_cmd.add_argument(
        "--test", required=True, help="Parquet log of the users to recommend to"
    )
    recommend_cmd.add_argument("--lookups", required=True, help=_LOOKUP_HELP)
    recommend_cmd.add_argument("--learner", choices=_OTHER_LEARNERS, help=_LEARNER_HELP)
    recommend_cmd.set_defaults(command=_recommend)

    shards_cmd = subparsers.add_parser(
        "recommend-from-shards",
        parents=[common],
        help="the main job, restartable, from shards",
    )
    shards_cmd.add_argument(
        "--train", required=True, help="folder of shard files to learn from"
    )
    shards_cmd.add_argument(
        "--test", required=True, help="folder of shard files to recommend from"
    )
    shards_cmd.add_argument("--lookups", required=True, help=_LOOKUP_HELP)
    shards_cmd.set_defaults(command=_recommend_from_shards)

    run_cmd = subparsers.add_parser(
        "run", parents=[common], help="any job; writes the table 'result'"
    )
    run_cmd.add_argument(
        "job", choices=discover_jobs(), metavar="job", help="a name that 'jobs' lists"
    )
    run_cmd.add_argument("--data", required=True, help="folder of the Parquet tables")
    run_cmd.add_argument(
        "--shards", help="folder of shard files, for the jobs that load them"
    )
    run_cmd.add_argument(
        "--every", help="keep a stream running at this interval, such as '1 minute'"
    )
    run_cmd.add_argument("--learner", choices=_OTHER_LEARNERS, help=_LEARNER_HELP)
    run_cmd.set_defaults(command=_run_job)

    subparsers.add_parser("jobs", help="list all jobs").set_defaults(command=None)
    return parser


def date(text: str) -> int:
    """Parse and validate a date in yyyyMMdd format."""
    return LogRules(cutoff=int(text)).cutoff


def _rules(args: argparse.Namespace) -> LogRules:
    return LogRules(cutoff=args.cutoff) if args.cutoff else DEFAULT_RULES


def _settings(
    spark: SparkSession,
    args: argparse.Namespace,
    defaults: BoostingSettings = DEFAULT_BOOSTING,
) -> BoostingSettings:
    return replace(
        defaults, **(files.read_json(spark, args.settings) if args.settings else {})
    )


def _resolve_learner(spark: SparkSession, args: argparse.Namespace) -> Learner:
    if args.learner and args.settings:
        raise SystemExit(
            "nextclick: --settings are for boosted trees, not for another --learner"
        )
    return standard_learners()[args.learner] if args.learner else _settings(spark, args)


def _recommend(spark: SparkSession, args: argparse.Namespace) -> None:
    logs = union_logs(
        train=spark.read.parquet(args.train), test=spark.read.parquet(args.test)
    )
    lookups = LookupTables.read(spark, args.lookups)
    output = OutputDirectory(spark, args.output)
    recommend_from_logs(
        logs, lookups, output, _rules(args), _resolve_learner(spark, args)
    )


def _recommend_from_shards(spark: SparkSession, args: argparse.Namespace) -> None:
    output = OutputDirectory(spark, args.output)
    settings = _settings(spark, args)
    recommend_from_folders(
        args.train, args.test, args.lookups, output, _rules(args), settings
    )


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job = discover_jobs()[args.job]
    job_params = inspect.signature(job).parameters
    options = {"output_dir": args.output} if "output_dir" in job_params else {}
    if "settings" in job_params:
        settings_option = "settings", _settings(
            spark, args, job_params["settings"].default
        )
    else:
        settings_option = "learner", _resolve_learner(spark, args)
    for flag, parameter, value in [
        ("cutoff", "rules", _rules(args)),
        ("settings", *settings_option),
        ("learner", "learner", _resolve_learner(spark, args)),
        ("shards", "shard_folder", args.shards),
        ("every", "every", args.every),
    ]:
        if getattr(args, flag) is None:
            continue
        if parameter not in job_params:
            raise SystemExit(f"nextclick: {args.job} doesn't take --{flag}")
        options[parameter] = value
    OutputDirectory(spark, args.output).write_table(
        "result", job(spark, args.data, **options)
    )

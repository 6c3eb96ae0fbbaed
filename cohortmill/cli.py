"""Command line for the batch jobs and the landing-folder watcher. Spark is configured through spark-submit."""

from __future__ import annotations

import argparse
import json
import logging
import tomllib
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from cohortmill.plans import jobs, reports
from cohortmill.plans.run import STAGES, SUCCESS, Run
from cohortmill.runtime import build_session
from cohortmill.sources.parquet import read_extract
from cohortmill.streaming.extracts import ExtractWatcher
from cohortmill.study import Study

# Exit code for a run halted by bad data. Unlike a crash (exit code 1), it should not be retried by a scheduler.
EXIT_HALTED = 3


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cohortmill").setLevel(logging.INFO)
    return options.action(SparkSession.getActiveSession() or build_session(), options)


def load_study(path: str) -> Study:
    """Load study parameters from a local TOML or JSON file."""
    text = Path(path).read_text(encoding="utf-8")
    return Study.from_dict(
        json.loads(text) if path.endswith(".json") else tomllib.loads(text)
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> int:
    source = read_extract(spark, options.parquet) if options.parquet else options.csv
    return _finish_run(
        jobs.run_study(
            spark, options.root, options.study, options.run_id, options.stage, source
        )
    )


def _run_resume(spark: SparkSession, options: argparse.Namespace) -> int:
    return _finish_run(jobs.resume_study(spark, options.root, options.run_id))


def _run_report(spark: SparkSession, options: argparse.Namespace) -> int:
    ratios_df = reports.extended_report(
        spark, options.cohort, options.output, options.study.analysis
    )
    print(json.dumps([row.asDict() for row in ratios_df.collect()], indent=2))
    return 0


def _run_watch(spark: SparkSession, options: argparse.Namespace) -> int:
    ExtractWatcher(spark, options.landing, options.root, options.study).start(
        options.every
    ).awaitTermination()
    return 0


def _finish_run(run: Run) -> int:
    print(json.dumps({"run_id": run.run_id, **run.summary()}, indent=2))
    return 0 if run.outcome == SUCCESS else EXIT_HALTED


def _build_parser() -> argparse.ArgumentParser:
    study_parent = argparse.ArgumentParser(add_help=False)
    study_parent.add_argument(
        "--study",
        type=load_study,
        default=Study(),
        help="TOML or JSON file of study parameters",
    )
    root_parent = argparse.ArgumentParser(add_help=False)
    root_parent.add_argument(
        "--root", required=True, help="folder or URI of the stored layers"
    )

    parser = argparse.ArgumentParser(prog="cohortmill", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    run = commands.add_parser(
        "run",
        parents=[root_parent, study_parent],
        help="run a study, or one stage of it",
    )
    run.add_argument("--stage", choices=["all", *STAGES], default="all")
    run.add_argument("--run-id", help="by default a new one")
    source = run.add_mutually_exclusive_group()
    source.add_argument(
        "--parquet",
        metavar="FOLDER",
        help="land FOLDER/<table>.parquet in the raw layer first",
    )
    source.add_argument(
        "--csv", metavar="FOLDER", help="read FOLDER/<table>/*.csv where it lies"
    )
    run.set_defaults(action=_run)

    resume = commands.add_parser(
        "resume", parents=[root_parent], help="finish a run that was stopped"
    )
    resume.add_argument("--run-id", required=True)
    resume.set_defaults(action=_run_resume)

    report = commands.add_parser(
        "report", parents=[study_parent], help="write the full statistical report"
    )
    report.add_argument(
        "--cohort", required=True, help="the CSV copy of a published cohort"
    )
    report.add_argument("--output", required=True)
    report.set_defaults(action=_run_report)

    watch = commands.add_parser(
        "watch",
        parents=[root_parent, study_parent],
        help="run the study on each marked extract",
    )
    watch.add_argument("--landing", required=True)
    watch.add_argument(
        "--every",
        help="such as '5 minutes'; by default, work off what has arrived and end",
    )
    watch.set_defaults(action=_run_watch)
    return parser

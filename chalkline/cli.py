"""Command-line interface for running batch jobs, ingesting files and starting streaming jobs."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chalkline.catalog import JOBS
from chalkline.ingest.attendance_files import AttendanceLoad
from chalkline.ingest.demographics_files import (
    summarize_flag_quality,
    load_demographics,
)
from chalkline.ingest.school_base_files import (
    LAYOUTS,
    load_school_base,
    compute_school_totals,
)
from chalkline.rules import load_rules
from chalkline.session import build_session
from chalkline.sources.schemas import get_schema_ddl
from chalkline.sources.tables import Sources
from chalkline.storage.scratch import cleanup_scratch_dirs
from chalkline.storage.tables import StoredTable
from chalkline.streaming.absence_alerts import AbsenceAlerts
from chalkline.streaming.chronic_absence import ChronicAbsence
from chalkline.streaming.closed_weeks import ClosedWeeks
from chalkline.streaming.elpa_growth import ElpaGrowth
from chalkline.streaming.job import COMPACTION_INTERVAL, read_feed
from chalkline.streaming.participation import ParticipationMonitor
from chalkline.streaming.silences import DistrictInactivityMonitor
from chalkline.streaming.timeliness import SubmissionTimeliness

# Maps each stream name to (job class, streaming input table, required static tables).
STREAMS = {
    "chronic_absence": (
        ChronicAbsence,
        "attendance_spans",
        ("school_calendars", "student_demographics"),
    ),
    "absence_alerts": (AbsenceAlerts, "attendance_spans", ("school_calendars",)),
    "participation_watch": (ParticipationMonitor, "school_base", ("school_directory",)),
    "elpa_growth": (ElpaGrowth, "elpa_records", ()),
    "submission_timeliness": (SubmissionTimeliness, "attendance_spans", ()),
    "closed_weeks": (ClosedWeeks, "attendance_spans", ()),
    "district_silences": (DistrictInactivityMonitor, "attendance_spans", ()),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command and show the first rows of its result."""
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:33}{inspect.getdoc(job).splitlines()[0]}")
        return
    try:
        args.options = _parse_job_options(args) if args.command == "run" else {}
    except (OSError, ValueError) as error:
        parser.error(str(error))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("chalkline").setLevel(logging.INFO)
    spark = build_session()
    try:
        args.handler(spark, args).show(truncate=40)
    finally:
        cleanup_scratch_dirs(spark)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="chalkline", description="A-F school ratings on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the batch jobs")

    run_parser = subparsers.add_parser("run", help="run a batch job")
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument(
        "--source", required=True, help="folder of the source tables"
    )
    run_parser.add_argument("--output", required=True, help="folder to write to")
    run_parser.add_argument("--rules", help="JSON rule set")
    run_parser.add_argument(
        "--run-date", type=date.fromisoformat, help="date to name outputs by"
    )
    run_parser.add_argument(
        "--growth-file", help="CSV of delivered subgroup growth letters"
    )
    run_parser.add_argument(
        "--regrade-from", type=int, help="first stored year to grade again"
    )
    run_parser.set_defaults(handler=_run_job)

    _add_load_command(subparsers, "attendance", _load_attendance)
    _add_load_command(subparsers, "demographics", _load_demographics)
    counts_parser = _add_load_command(subparsers, "test-counts", _load_test_counts)
    counts_parser.add_argument("--layout", required=True, choices=LAYOUTS)

    follow_parser = subparsers.add_parser(
        "follow", help="keep a result current from a feed"
    )
    follow_parser.add_argument("stream", choices=STREAMS)
    follow_parser.add_argument(
        "--feed", required=True, help="folder in which Parquet files arrive"
    )
    follow_parser.add_argument(
        "--source", required=True, help="folder of the static tables"
    )
    follow_parser.add_argument(
        "--state", required=True, help="folder for the checkpoint and the result"
    )
    follow_parser.add_argument("--files-per-batch", type=int)
    follow_parser.add_argument(
        "--every", help='go on at this interval, such as "5 minutes"'
    )
    follow_parser.add_argument(
        "--compact-every", type=int, default=COMPACTION_INTERVAL, metavar="BATCHES"
    )
    follow_parser.set_defaults(handler=_run_stream)
    return parser


def _add_load_command(subparsers, dataset: str, handler) -> argparse.ArgumentParser:
    load_parser = subparsers.add_parser(
        f"load-{dataset}", help=f"load delivered {dataset} files"
    )
    load_parser.add_argument(
        "--delivery", required=True, help="folder of the delivered files"
    )
    load_parser.add_argument(
        "--source", required=True, help="folder of the source tables to fill"
    )
    load_parser.set_defaults(handler=handler)
    return load_parser


def _parse_job_options(args: argparse.Namespace) -> dict[str, object]:
    """Build and validate the job's keyword arguments before a Spark session is started."""
    parameters = inspect.signature(JOBS[args.job]).parameters
    cli_options = {
        "rules": args.rules and load_rules(args.rules),
        "run_date": args.run_date,
        "growth_file": args.growth_file,
        "regrade_from": args.regrade_from,
    }
    options = {name: value for name, value in cli_options.items() if value}
    for name in options.keys() - parameters.keys():
        raise ValueError(f"{args.job} takes no --{name.replace('_', '-')}")
    if "rules" in options and not isinstance(
        options["rules"], parameters["rules"].annotation
    ):
        raise ValueError(
            f"{args.rules} is based on the other generation than {args.job}"
        )
    if "output_dir" in parameters:
        options["output_dir"] = args.output
    return options


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    result_df = JOBS[args.job](spark, args.source, **args.options)
    path = f"{args.output}/results/{args.job}"
    return StoredTable(spark, path, get_schema_ddl(result_df)).replace(result_df)


def _load_attendance(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    loader = AttendanceLoad(spark, args.source)
    loader.load(args.delivery, Sources(spark, args.source)["school_calendars"])
    return loader.summary()


def _load_demographics(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return summarize_flag_quality(load_demographics(spark, args.delivery, args.source))


def _load_test_counts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return compute_school_totals(
        load_school_base(spark, {args.layout: args.delivery}, args.source)
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job_class, feed_table, static_tables = STREAMS[args.stream]
    sources = Sources(spark, args.source)
    job = job_class(spark, args.state, *(sources[name] for name in static_tables))
    stream_df = read_feed(spark, feed_table, args.feed, args.files_per_batch)
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    job.start(stream_df, args.compact_every, **trigger).awaitTermination()
    return job.result()

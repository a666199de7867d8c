"""The command line: one command for each job that a scheduler or an operator would start."""

import argparse
import logging
import pkgutil
import time
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.functions.coerce import TIME_FORMATS
from fleetgauge.functions.robust import DEFAULT_THRESHOLD
from fleetgauge.hours import Hour
from fleetgauge.operators.reports import today
from fleetgauge.plans.backfill import DEFAULT_FIRST_HOUR, backfill
from fleetgauge.plans.compaction import compact
from fleetgauge.plans.hourly import run_hour
from fleetgauge.plans.reconciliation import reconcile
from fleetgauge.plans.report_script import run_reports
from fleetgauge.plans.retention import roll_up_and_expire
from fleetgauge.queries import find_queries
from fleetgauge.session import build_session
from fleetgauge.sources.catalog import DEFAULT_DATABASE, Catalog
from fleetgauge.sources.payloads import keyed_records
from fleetgauge.sources.publisher import publish
from fleetgauge.sources.raw_zone import RawZone
from fleetgauge.sources.store import Store
from fleetgauge.streaming.curation import HourlyAlerts, StreamCuration
from fleetgauge.streaming.detection import WindowDetection
from fleetgauge.streaming.device_state import DeviceState
from fleetgauge.streaming.file_refresh import FileRefresh, read_file_notifications
from fleetgauge.streaming.history import HistoryScoring
from fleetgauge.streaming.job import (
    ARRIVAL_GRACE_PERIOD,
    TRIGGER_BYTES,
    StreamJob,
    read_record_stream,
    monitor_queries,
)
from fleetgauge.streaming.panel import SensorPanel
from fleetgauge.streaming.raw_delivery import RawDelivery
from fleetgauge.streaming.resends import ResendDeduplicator
from fleetgauge.streaming.silence import SilenceAlarms

STREAM_JOBS = {
    job.name: job
    for job in (
        RawDelivery,
        StreamCuration,
        HourlyAlerts,
        WindowDetection,
        ResendDeduplicator,
        SensorPanel,
        DeviceState,
        SilenceAlarms,
        HistoryScoring,
    )
}

_MAX_DISPLAY_ROWS = 50


def _resolve_callable(name: str) -> Callable:
    try:
        return pkgutil.resolve_name(name)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _parse_timestamp(text: str) -> datetime:
    try:
        return datetime.fromisoformat(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(f"{text!r} is not an ISO-8601 time") from error


_OPTIONS = {
    "job": {"choices": STREAM_JOBS},
    "name": {
        "choices": find_queries(),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "notifier": {
        "type": _resolve_callable,
        "help": "module:function that sends an alert",
    },
    "--raw": {"required": True, "help": "root of the raw zone"},
    "--out": {"required": True, "help": "root of the processed tables"},
    "--to": {"required": True, "help": "folder for the results"},
    "--input": {"required": True, "help": "folder of Parquet files to read"},
    "--data-dir": {"required": True, "help": "folder that holds the input tables"},
    "--time": {
        "type": _parse_timestamp,
        "required": True,
        "help": "any ISO-8601 time in the hour",
    },
    "--first": {
        "type": _parse_timestamp,
        "default": DEFAULT_FIRST_HOUR,
        "help": "a time in the first hour",
    },
    "--last": {
        "type": _parse_timestamp,
        "help": "a time in the last hour; by default the range has no end",
    },
    "--day": {"type": date.fromisoformat, "help": "by default today"},
    "--earlier-day": {"type": date.fromisoformat, "help": "by default the day before"},
    "--threshold": {
        "type": float,
        "default": DEFAULT_THRESHOLD,
        "help": "least score to flag",
    },
    "--ledger": {
        "help": "folder that records finished hours, so that a restart can resume"
    },
    "--landing-log": {
        "help": "folder of Parquet files with the paths of new raw files"
    },
    "--database": {"default": DEFAULT_DATABASE},
    "--register-in": {
        "metavar": "DATABASE",
        "help": "keep the tables of this database current",
    },
    "--time-formats": {
        "nargs": "+",
        "choices": TIME_FORMATS,
        "default": (),
        "help": "besides ISO",
    },
    "--before": {
        "type": date.fromisoformat,
        "required": True,
        "help": "first day to keep in full",
    },
    "--slack": {
        "type": float,
        "default": ARRIVAL_GRACE_PERIOD.seconds,
        "help": "seconds out of order",
    },
    "--trigger-bytes": {
        "type": int,
        "default": TRIGGER_BYTES,
        "help": "most input of one batch",
    },
    "--every": {
        "type": float,
        "help": "seconds between batches; by default catch up and stop",
    },
    "--notify": {
        "type": _resolve_callable,
        "help": "module:function that sends an alert",
    },
    "--sender": {
        "type": _resolve_callable,
        "required": True,
        "help": "module:function",
    },
}

Command = Callable[[SparkSession, argparse.Namespace], int | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("fleetgauge").setLevel(logging.INFO)
    return args.run(SparkSession.getActiveSession() or build_session(), args) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fleetgauge", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Command, *options: str) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])

    hourly_options = (
        "--raw",
        "--out",
        "--threshold",
        "--notify",
        "--register-in",
        "--time-formats",
    )
    add_command("run-hour", _run_hour, "--time", *hourly_options)
    add_command("backfill", _backfill, "--first", "--last", *hourly_options, "--ledger")
    add_command("watch", _watch, *hourly_options, "--landing-log", "--every")
    add_command("send-alerts", _send_alerts, "notifier", "--out")
    add_command("reconcile", _reconcile, "--out", "--threshold", "--notify")
    add_command("expire", _expire, "--out", "--before")
    add_command("compact", _compact, "--first", "--last", "--raw", "--to")
    add_command(
        "reports", _reports, "--out", "--to", "--day", "--earlier-day", "--database"
    )
    add_command("publish", _publish, "--input", "--sender")
    add_command("baselines", _baselines, "--input", "--out")
    stream_options = "--threshold", "--notify", "--slack", "--trigger-bytes"
    add_command(
        "stream", _stream, "job", "--input", "--out", "--every", *stream_options
    )
    add_command("query", _query, "name", "--data-dir")
    return parser


def _get_job_options(args: argparse.Namespace) -> dict:
    return {"database": args.register_in, "time_formats": args.time_formats}


def _run_hour(spark: SparkSession, args: argparse.Namespace) -> None:
    """Curate one hour of raw files, detect its anomalies, and alert if there is a notifier."""
    outbox = Store(spark, args.out).outbox(args.notify) if args.notify else None
    hour_and_paths = args.time, args.raw, args.out
    print(
        run_hour(
            spark, *hour_and_paths, args.threshold, outbox, **_get_job_options(args)
        )
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> int:
    """Process a range of past hours. The exit status is 1 if any lacked a required field."""
    range_and_paths = args.first, args.last, args.raw, args.out
    outbox = Store(spark, args.out).outbox(args.notify)
    options = {"target": outbox, "ledger": args.ledger, **_get_job_options(args)}
    outcomes = backfill(spark, *range_and_paths, args.threshold, **options)
    for outcome in outcomes:
        print(outcome.hour.folder, outcome.status, *outcome.missing_fields)
    return int(any(outcome.missing_fields for outcome in outcomes))


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh every hour in which raw files have landed since the last time."""
    raw_zone = RawZone(spark, args.raw)
    job = FileRefresh(
        spark, args.out, raw_zone, args.threshold, args.notify, **_get_job_options(args)
    )
    if args.landing_log:
        _run_stream(job, read_file_notifications(spark, args.landing_log), args.every)
        return
    job.poll()
    while args.every is not None:
        time.sleep(args.every)
        job.poll()


def _reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Mend the hours whose stored anomalies are not those of their curated rows at a threshold."""
    reconciliation_df = reconcile(spark, args.out, args.threshold, args.notify)
    print(f"mended {reconciliation_df.filter('missing + surplus > 0').count()} hours")


def _expire(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the curated rows before a day with hourly summaries per device."""
    print(f"expired {len(roll_up_and_expire(spark, args.out, str(args.before)))} hours")


def _send_alerts(spark: SparkSession, args: argparse.Namespace) -> int:
    """Send the stored alerts that have not gone out yet. The exit status is 1 if any failed."""
    sent, failed = Store(spark, args.out).outbox(args.notifier).deliver()
    print(f"sent {len(sent)}, failed {len(failed)}")
    return int(bool(failed))


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite a range of raw hours as a few gzipped JSON Lines files below another root."""
    source = RawZone(spark, args.raw)
    hours = source.hours(
        Hour.holding(args.first), args.last and Hour.holding(args.last)
    )
    compact(source, RawZone(spark, args.to), hours).orderBy("dt", "hour").show(
        _MAX_DISPLAY_ROWS
    )


def _reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Declare the tables, and save all standing reports for a day."""
    day = args.day or date.fromisoformat(today())
    earlier_day = args.earlier_day or day - timedelta(days=1)
    catalog = Catalog(Store(spark, args.out), args.database)
    run_reports(catalog, str(day), str(earlier_day), args.to).show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Send a table of readings to a stream, as JSON records keyed by device."""
    result = publish(keyed_records(spark.read.parquet(args.input)), args.sender)
    print(f"sent {result.sent}, failed {result.failed}")


def _baselines(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store daily baselines from a table of readings, for the history_scoring stream job."""
    HistoryScoring(spark, args.out).store_baselines(spark.read.parquet(args.input))


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the stream records that arrive in a folder."""
    job_class = STREAM_JOBS[args.job]
    cli_options = {"threshold": args.threshold, "notify": args.notify}
    options = {
        field.name: cli_options[field.name]
        for field in fields(job_class)
        if field.name in cli_options
    }
    if args.notify and "notify" not in options:
        raise SystemExit(f"The job {args.job} sends no alerts")
    job = job_class(spark, args.out, slack=timedelta(seconds=args.slack), **options)
    _run_stream(
        job, read_record_stream(spark, args.input, args.trigger_bytes), args.every
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the first rows of a ready-made query."""
    find_queries()[args.name](spark, args.data_dir).show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _run_stream(
    job: StreamJob, stream_df: DataFrame, trigger_seconds: float | None
) -> None:
    if trigger_seconds is None:
        job.catch_up(stream_df)
    else:
        monitor_queries(job.start(stream_df, timedelta(seconds=trigger_seconds)))

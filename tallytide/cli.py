"""Roll up counted facts and report on host metrics.

A TABLE is a Parquet PATH, versioned:PATH, catalog:NAME or jdbc:URL#NAME.
An INSTANT needs an offset, as in '2025-01-01 10:00+03'. Instants are shown in UTC.
"""

from __future__ import annotations

import json
import logging
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallytide import schemas
from tallytide.functions.times import DEFAULT_TIMEZONE, epoch_micros
from tallytide.operators.buckets import EXTREME_AGGREGATES
from tallytide.plans import metric_loads, publishing, reports, rollup_jobs
from tallytide.plans.metric_loads import METRIC_PARTITIONING
from tallytide.plans.rollup_jobs import ROLLUP_PARTITIONING, RollupReport
from tallytide.queries.catalog import QUERIES
from tallytide.session import build_session
from tallytide.sources.addresses import open_source, open_table
from tallytide.sources.dataset import stream_folder
from tallytide.sources.json_documents import read_json_facts
from tallytide.sources.tables import Table
from tallytide.sources.versioned import VersionedFolder
from tallytide.sources.web_api import DEFAULT_TIMEOUT_MS, WebClient, read_api
from tallytide.streaming.jobs import POLL_INTERVAL, run_with_restarts
from tallytide.streaming.polling import Poller
from tallytide.streaming.rollups import RESPONSE_ROLLUPS_SCHEMA, ResponseRollups

Handler = Callable[[SparkSession, Namespace], int | None]

_MAX_DISPLAY_ROWS = 100


def _instant(text: str) -> str:
    try:
        epoch_micros(text)
    except ValueError as error:
        raise ArgumentTypeError(str(error)) from error
    return text


_OPTIONS = {
    "data": dict(
        metavar="PATH", required=True, help="the folder of the standard tables"
    ),
    "metrics": dict(metavar="TABLE", required=True, help="the metric table"),
    "lines": dict(metavar="TABLE", required=True, help="the uploaded lines"),
    "facts": dict(metavar="TABLE", required=True, help="the facts"),
    "sources": dict(
        metavar="TABLE", required=True, help="the web sources and their periods"
    ),
    "responses": dict(metavar="TABLE", required=True, help="the landed answers"),
    "target": dict(metavar="TABLE", required=True, help="the table to write"),
    "refusals": dict(
        metavar="TABLE", required=True, help="where refused rows are kept"
    ),
    "folder": dict(
        metavar="PATH", required=True, help="the job's own folder on shared storage"
    ),
    "output": dict(
        metavar="PATH", help="a new folder for the result; without it, rows are shown"
    ),
    "start": dict(
        type=_instant, metavar="INSTANT", help="the start of the period, included"
    ),
    "end": dict(
        type=_instant, metavar="INSTANT", help="the end of the period, excluded"
    ),
    "from-ts": dict(
        type=int, help="the start of the period in epoch seconds, included"
    ),
    "to-ts": dict(type=int, help="the end of the period in epoch seconds, excluded"),
    "zone": dict(
        default=DEFAULT_TIMEZONE,
        help="the zone of hours and days (default: %(default)s)",
    ),
    "slice-seconds": dict(
        type=int, default=3600, help="the most time one request asks for"
    ),
    "timeout-ms": dict(
        type=int, default=DEFAULT_TIMEOUT_MS, help="the wait for an answer"
    ),
    "attempts": dict(type=int, default=1, help="how often a failing request is made"),
    "every": dict(
        type=lambda seconds: timedelta(seconds=float(seconds)),
        default=POLL_INTERVAL,
        metavar="SECONDS",
        help="the interval (default: 10)",
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The status is 1 if a rollup wrote nothing; any failure raises."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    return args.handler(build_session(args.master), args) or 0


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a data folder."""
    _write_or_show(QUERIES[args.name](spark, args.data), args)


def top_values(spark: SparkSession, args: Namespace) -> None:
    """Report the highest samples of every series in a period."""
    samples = metric_loads.scan_metrics(
        _open_metric_source(spark, args), args.start, args.end
    )
    _write_or_show(reports.top_values(samples, k=args.k), args)


def hourly_sum(spark: SparkSession, args: Namespace) -> None:
    """Report hourly sums on a complete grid, with empty hours shown."""
    metrics = _open_metric_source(spark, args)
    _write_or_show(
        reports.stored_hourly_sum(
            metrics, args.first_hour, args.last_hour, args.groups
        ),
        args,
    )


def hourly_increment(spark: SparkSession, args: Namespace) -> None:
    """Report how one series changes from hour to hour."""
    samples = _open_metric_source(spark, args).read()
    _write_or_show(
        reports.hourly_increment(
            samples, args.group, args.metric, args.zone, args.pick
        ),
        args,
    )


def daily_min_max(spark: SparkSession, args: Namespace) -> None:
    """Report the lowest and highest reading per host and local day."""
    samples = metric_loads.scan_metrics(
        _open_metric_source(spark, args), args.start, args.end
    )
    _write_or_show(reports.daily_min_max(samples, args.group, zone=args.zone), args)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Write all four reports for one day and the whole fleet; deliver their control totals."""
    metrics = _open_metric_source(spark, args)
    _write_or_show(
        publishing.publish_reports(metrics, args.day, args.folder, args.zone), args
    )


def reload_metrics(spark: SparkSession, args: Namespace) -> None:
    """Replace the metric table's content by the valid uploaded lines."""
    _run_load_job(
        metric_loads.reload_metrics, _open_metric_target(spark, args.target), args
    )


def upsert_metrics(spark: SparkSession, args: Namespace) -> None:
    """Merge uploaded lines into the metric table in a versioned folder."""
    _run_load_job(
        metric_loads.upsert_metrics,
        _open_metric_target(spark, f"versioned:{args.folder}"),
        args,
    )


def rollup(spark: SparkSession, args: Namespace) -> int:
    """Roll up every source's landed answers once and append the sums."""
    sources = open_source(spark, args.sources, schemas.API_SOURCES).read()
    responses = open_source(spark, args.responses, schemas.API_RESPONSES).read()
    return _print_report(
        rollup_jobs.run_rollup(sources, responses, *_build_rollup_args(spark, args))
    )


def rollup_api(spark: SparkSession, args: Namespace) -> int:
    """Fetch a period from a web source, sum it per group and append the sums."""
    facts = read_api(
        spark,
        args.url,
        args.from_ts,
        args.to_ts,
        args.slice_seconds,
        _create_client(args),
    )
    return _print_report(
        rollup_jobs.rollup_facts(facts, *_build_rollup_args(spark, args))
    )


def rollup_json(spark: SparkSession, args: Namespace) -> int:
    """Sum a folder of JSON documents per group and append the sums."""
    facts = read_json_facts(spark, args.path)
    return _print_report(
        rollup_jobs.rollup_facts(facts, *_build_rollup_args(spark, args))
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Roll up by the hour all days of the fact history that are not done yet."""
    days = rollup_jobs.backfill_rollups(
        open_source(spark, args.facts, schemas.FACTS).read(),
        VersionedFolder(
            spark, f"{args.folder}/table", schemas.STORED_ROLLUPS, ROLLUP_PARTITIONING
        ),
        VersionedFolder(
            spark,
            f"{args.folder}/refusals",
            schemas.REJECTED_ROLLUPS,
            ROLLUP_PARTITIONING,
        ),
        args.before,
    )
    print(json.dumps({"days_done": len(days)}))


def poll(spark: SparkSession, args: Namespace) -> None:
    """Poll the web sources for their next period, landing every answer, until stopped."""
    sources = open_source(spark, args.sources, schemas.API_SOURCES).read()
    landing = open_table(spark, args.responses, schemas.API_RESPONSES)
    settings = args.folder, _create_client(args), args.slice_seconds
    run_with_restarts(
        lambda: Poller(sources, landing, *settings).start(args.every), args.every
    )


def stream_rollup(spark: SparkSession, args: Namespace) -> None:
    """Roll up every answer that lands in a Parquet folder and append the sums."""
    schema = schemas.STORED_ROLLUPS if args.no_response_id else RESPONSE_ROLLUPS_SCHEMA
    target = args.target and open_table(spark, args.target, schema, ROLLUP_PARTITIONING)
    stream = stream_folder(spark, args.path, schemas.API_RESPONSES)
    job = ResponseRollups(spark, args.folder, target)
    if args.once:
        job.start(stream, None).awaitTermination()
    else:
        run_with_restarts(lambda: job.start(stream, args.every), args.every)


def unused_files(spark: SparkSession, args: Namespace) -> None:
    """List what a versioned folder no longer needs, one path to a line, for its owner to delete."""
    for path in VersionedFolder.existing(spark, args.path).unused_paths():
        print(path)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "tallytide", description=__doc__, formatter_class=RawDescriptionHelpFormatter
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(handler: Handler, *options: str) -> ArgumentParser:
        name = handler.__name__.replace("_", "-")
        text = handler.__doc__
        sub = commands.add_parser(name, help=text, description=text, allow_abbrev=False)
        sub.set_defaults(handler=handler)
        for option in options:
            sub.add_argument(f"--{option}", **_OPTIONS[option])
        return sub

    sub = command(query, "data", "output")
    sub.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of: %(choices)s"
    )

    sub = command(top_values, "metrics", "start", "end", "output")
    sub.add_argument(
        "-k", type=int, default=3, help="rows per series (default: %(default)s)"
    )

    sub = command(hourly_sum, "metrics", "output")
    sub.add_argument("first_hour", type=_instant, help="when the first hour starts")
    sub.add_argument(
        "last_hour", type=_instant, help="when the last hour starts, at the latest"
    )
    sub.add_argument("--groups", nargs="+", help="the hosts (default: all)")

    sub = command(hourly_increment, "metrics", "zone", "output")
    sub.add_argument("group")
    sub.add_argument("metric")
    sub.add_argument(
        "--pick",
        choices=EXTREME_AGGREGATES,
        default="min",
        help="what stands for an hour",
    )

    sub = command(daily_min_max, "metrics", "start", "end", "zone", "output")
    sub.add_argument("--group", help="the host (default: all)")

    sub = command(publish, "metrics", "folder", "zone", "output")
    sub.add_argument("day", type=date.fromisoformat)

    command(reload_metrics, "lines", "target", "refusals")
    command(upsert_metrics, "lines", "folder", "refusals")
    command(rollup, "sources", "responses", "target", "refusals", "from-ts", "to-ts")

    fetching = "slice-seconds", "timeout-ms", "attempts"
    command(
        rollup_api, "target", "refusals", "from-ts", "to-ts", *fetching
    ).add_argument("url")
    command(rollup_json, "target", "refusals", "from-ts", "to-ts").add_argument("path")

    sub = command(backfill, "facts", "folder")
    sub.add_argument(
        "--before", type=date.fromisoformat, help="the first UTC day to leave out"
    )

    command(poll, "sources", "responses", "folder", "every", *fetching)
    command(unused_files).add_argument("path")

    sub = command(stream_rollup, "folder", "every")
    sub.add_argument("path")
    sub.add_argument(
        "--target", metavar="TABLE", help="default: a table in the job's folder"
    )
    sub.add_argument(
        "--once", action="store_true", help="process what has landed, then stop"
    )
    sub.add_argument(
        "--no-response-id",
        action="store_true",
        help="for a target without that column; a crash may then double a batch",
    )
    return parser


def _open_metric_source(spark: SparkSession, args: Namespace) -> Table:
    return open_source(spark, args.metrics, schemas.METRIC_SAMPLES, METRIC_PARTITIONING)


def _open_metric_target(spark: SparkSession, address: str) -> Table:
    return open_table(spark, address, schemas.METRIC_SAMPLES, METRIC_PARTITIONING)


def _build_rollup_args(spark: SparkSession, args: Namespace) -> tuple:
    target = open_table(spark, args.target, schemas.STORED_ROLLUPS, ROLLUP_PARTITIONING)
    refusals = open_table(spark, args.refusals, schemas.REJECTED_ROLLUPS)
    return target, refusals, args.from_ts, args.to_ts


def _create_client(args: Namespace) -> WebClient:
    return WebClient(timeout_ms=args.timeout_ms, attempts=args.attempts)


def _run_load_job(job: Callable, target: Table, args: Namespace) -> None:
    lines = open_source(target.spark, args.lines, schemas.METRIC_UPLOADS).read()
    quarantine = open_table(target.spark, args.refusals, schemas.REJECTED_UPLOADS)
    print(json.dumps(asdict(job(lines, target, quarantine))))


def _print_report(report: RollupReport) -> int:
    print(json.dumps(report.summary()))
    return 0 if report.success else 1


def _write_or_show(rows: DataFrame, args: Namespace) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(_MAX_DISPLAY_ROWS, truncate=False)

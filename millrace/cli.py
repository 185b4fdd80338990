"""Command-line interface for running batch and streaming jobs, and querying or maintaining a data lake."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame

from millrace import ingest, plans
from millrace.operators.batches import MAX_RECORDS, WINDOW_SECONDS
from millrace.session import build_session
from millrace.sources.tables import MAX_BYTES_PER_TRIGGER, read_stream
from millrace.sources.text_files import follow_lines
from millrace.storage import catalog, retention, upkeep
from millrace.storage.files import FileSystem
from millrace.storage.lake import Lake
from millrace.streaming import consumers
from millrace.streaming.editors import EditorSessions
from millrace.streaming.incidents import LagIncidents
from millrace.streaming.monitoring import MonitoredConsumer, newest_arrival
from millrace.streaming.pages import NewPageFollowups, PageState
from millrace.streaming.producer import Producer
from millrace.streaming.rankings import BusiestWikis


def _find_jobs() -> dict[str, Callable[..., DataFrame]]:
    modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    return {
        name: function
        for module in modules
        for name, function in vars(importlib.import_module(module.name)).items()
        if inspect.isfunction(function)
        and function.__module__ == module.name
        and name[0] != "_"
    }


JOBS = _find_jobs()

# Maps each stream name to its job class and Parquet source table (None for text file sources).
STREAMS = {
    job_class.name: (job_class, table)
    for job_class, table in [
        (Producer, "feed_lines"),
        (consumers.EnvelopeConsumer, "batch_envelopes"),
        (consumers.EnvelopeInbox, None),
        (consumers.FirstAttemptConsumer, "batch_envelopes"),
        (consumers.HandOver, "batch_envelopes"),
        (MonitoredConsumer, "raw_changes"),
        (consumers.DeduplicatingConsumer, "raw_changes"),
        (consumers.LateDataRollup, "raw_changes"),
        (consumers.Delivery, "delivery_lines"),
        (consumers.TextDelivery, None),
        (BusiestWikis, "agg_partials"),
        (LagIncidents, "consumer_runs"),
        (EditorSessions, "landed_events"),
        (PageState, "landed_events"),
        (NewPageFollowups, "landed_events"),
    ]
}

# Parsers for job option values, keyed by the parameter's type annotation.
_OPTION_TYPES = {
    "str": str,
    "int": int,
    "datetime": datetime.fromisoformat,
    "Sequence[int]": lambda text: [int(part) for part in text.split(",")],
}


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    args.command(args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="millrace", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler, output=None, rows=20)
        return subparser

    add_command("jobs", _jobs)

    run = add_command("run", _run)
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("data_dir", help="the folder of input tables")
    run.add_argument(
        "options", nargs="*", metavar="name=value", help="options of the job"
    )

    follow = add_command("follow", _follow)
    follow.add_argument("stream", choices=STREAMS)
    follow.add_argument("inbox", help="the folder in which input files appear")
    follow.add_argument(
        "lake", help="the folder for the stream's tables and checkpoint"
    )
    follow.add_argument(
        "--once", action="store_true", help="stop when the inbox is worked off"
    )
    follow.add_argument(
        "--interval", default="30 seconds", help="the time between steps"
    )
    follow.add_argument(
        "--step-bytes",
        type=int,
        default=MAX_BYTES_PER_TRIGGER,
        help="the most input for one step",
    )
    follow.add_argument("--window-seconds", type=int, default=WINDOW_SECONDS)

    load = add_command("load", _load)
    load.add_argument("captures", help="the folder of text files, one per connection")
    load.add_argument("lake", help="the lake's folder")
    load.add_argument("--batch-size", type=int, default=MAX_RECORDS)
    load.add_argument(
        "--processed-at",
        type=datetime.fromisoformat,
        help="by default the newest file's time",
    )

    dashboard = add_command("dashboard", _dashboard)
    repair = add_command("repair", _repair)
    sql = add_command("sql", _sql)
    compact = add_command("compact", _compact)
    expire = add_command("expire", _expire)
    redrive = add_command("redrive", _redrive)
    for lake_parser in (sql, compact, expire, redrive, dashboard, repair):
        lake_parser.add_argument("lake", help="the lake's folder")
    sql.add_argument("query", help="SQL over events, agg_partials and edits_per_minute")
    compact.add_argument(
        "--fold-partials", action="store_true", help="also sum each hour's batches"
    )
    expire.add_argument("--days", type=int, default=retention.RETENTION_DAYS)
    redrive.add_argument("--window-seconds", type=int, default=WINDOW_SECONDS)
    repair.add_argument(
        "--cutoff", type=datetime.fromisoformat, help="leave earlier windows alone"
    )
    for as_of_parser in (dashboard, expire):
        as_of_parser.add_argument(
            "--as-of", type=datetime.fromisoformat, default=datetime.now(UTC)
        )

    for output_parser in (run, sql, dashboard):
        output_parser.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        output_parser.add_argument(
            "--rows", type=int, default=20, help="else print this many rows"
        )
    return parser


def _jobs(_: argparse.Namespace) -> None:
    """List the jobs and their options."""
    for name, job in JOBS.items():
        options = " ".join(f"[{option}=]" for option in _get_option_parsers(job))
        print(
            f"{name} {options}".rstrip(),
            f"    {inspect.getdoc(job).splitlines()[0]}",
            sep="\n",
        )


def _run(args: argparse.Namespace) -> None:
    """Run a batch job on a directory of input tables."""
    job = JOBS[args.job]
    parsers, options = _get_option_parsers(job), {}
    for name, _, raw_value in (option.partition("=") for option in args.options):
        if name not in parsers:
            raise SystemExit(
                f"{args.job} has no option {name!r}; it has: {', '.join(parsers) or 'none'}"
            )
        try:
            options[name] = parsers[name](raw_value)
        except ValueError as error:
            raise SystemExit(f"cannot read option {name!r}: {error}") from error
    _write_or_show(job(build_session(), args.data_dir, **options), args)


def _follow(args: argparse.Namespace) -> None:
    """Run a streaming job on files as they arrive in a directory."""
    spark = build_session()
    job_class, table = STREAMS[args.stream]
    if job_class is MonitoredConsumer:
        job = job_class(
            Lake(spark, args.lake),
            partial(newest_arrival, spark, args.inbox),
            args.window_seconds,
        )
    elif issubclass(job_class, consumers.LakeConsumer):
        job = job_class(Lake(spark, args.lake), args.window_seconds)
    else:
        job = job_class(spark, args.lake)
    if table:
        stream = read_stream(spark, args.inbox, table, args.step_bytes)
    else:
        stream = follow_lines(spark, args.inbox, args.step_bytes)
    job.start(stream, None if args.once else args.interval).awaitTermination()


def _load(args: argparse.Namespace) -> None:
    """Ingest a directory of server-sent event text files and print the run totals."""
    lake = Lake(build_session(), args.lake)
    _write_or_show(
        ingest.compute_run_totals(
            ingest.load_captures(
                args.captures, lake, args.batch_size, args.processed_at
            )
        ),
        args,
    )


def _dashboard(args: argparse.Namespace) -> None:
    """Show recent traffic per wiki, sorted by descending event count."""
    lake = _open_existing_lake(args.lake)
    _write_or_show(
        catalog.dashboard(lake.spark, lake.root, args.as_of).orderBy(
            "recent_events", ascending=False
        ),
        args,
    )


def _sql(args: argparse.Namespace) -> None:
    """Register a lake's tables and run a SQL query against them."""
    _write_or_show(catalog.query(_open_existing_lake(args.lake), args.query), args)


def _compact(args: argparse.Namespace) -> None:
    """Compact small files in a lake's closed hourly partitions."""
    lake = _open_existing_lake(args.lake)
    upkeep.compact(lake.events)
    if args.fold_partials:
        upkeep.fold_partials(lake)
    else:
        upkeep.compact(lake.partials)


def _expire(args: argparse.Namespace) -> None:
    """Hide expired hourly partitions from readers and list them in a manifest. No data is deleted."""
    _write_or_show(
        _open_existing_lake(args.lake).events.expire(args.as_of, args.days), args
    )


def _repair(args: argparse.Namespace) -> None:
    """Append corrective partial aggregates so the rollup counts each ingested event exactly once."""
    _write_or_show(
        upkeep.repair_rollup(_open_existing_lake(args.lake), args.cutoff), args
    )


def _redrive(args: argparse.Namespace) -> None:
    """Reprocess quarantined events whose timestamps are in milliseconds."""
    _write_or_show(
        ingest.redrive(_open_existing_lake(args.lake), args.window_seconds), args
    )


def _open_existing_lake(path: str) -> Lake:
    spark = build_session()
    if not FileSystem(spark, path).exists(path):
        raise SystemExit(f"there is no lake at {path}")
    return Lake(spark, path)


def _get_option_parsers(
    job: Callable[..., DataFrame],
) -> dict[str, Callable[[str], object]]:
    parameters = list(inspect.signature(job).parameters.values())[2:]
    return {
        p.name: _OPTION_TYPES[p.annotation.removesuffix(" | None")] for p in parameters
    }


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=80)

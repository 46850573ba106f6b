"""The command line: `python -m spoorwatch --help`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from spoorwatch.feeds import monitor as feed_monitor
from spoorwatch.lines import monitor as line_monitor
from spoorwatch.logins import monitor as login_monitor
from spoorwatch.queries import all_queries
from spoorwatch.sources.readers import RECORD_FORMATS
from spoorwatch.streaming.event_stream import EventStream
from spoorwatch.transactions import monitor as transaction_monitor

_MODES = {
    "batch": "process the stored input and replace the output",
    "catch-up": "stream what has arrived since the last run, then stop",
    "finish": "catch up, then also release the matches that wait for the watermark",
    "follow": "stream until interrupted",
}


def main(arguments: Sequence[str] | None = None) -> None:
    options = _parser().parse_args(arguments)
    options.run(options)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="spoorwatch", description="Find patterns in events."
    )
    commands = parser.add_subparsers(required=True)

    monitor = argparse.ArgumentParser(add_help=False)
    monitor.add_argument("input", help="a folder or glob of input files")
    monitor.add_argument(
        "output", help="the job's own folder, for its output and checkpoint"
    )
    modes = "; ".join(f"{mode}: {meaning}" for mode, meaning in _MODES.items())
    monitor.add_argument("--mode", choices=_MODES, default="batch", help=modes)
    monitor.add_argument(
        "--trigger-seconds",
        type=int,
        default=30,
        help="how often follow looks for new input",
    )
    records = argparse.ArgumentParser(add_help=False, parents=[monitor])
    records.add_argument("--format", choices=RECORD_FORMATS, default="parquet")
    records.add_argument(
        "--delay-ms", type=int, default=5000, help="a stream's allowed disorder"
    )

    logins = commands.add_parser(
        "login-monitor", parents=[records], help="watch logins"
    )
    logins.set_defaults(run=_run_login_monitor)

    payments = commands.add_parser(
        "transaction-monitor", parents=[records], help="watch payments"
    )
    payments.add_argument(
        "--wall-clock", action="store_true", help="stream by time of arrival"
    )
    payments.add_argument(
        "--time-zone", default="UTC", help="the zone of the clock in each line"
    )
    payments.add_argument(
        "--template",
        nargs=2,
        action="append",
        default=[],
        metavar=("TAG", "TEXT"),
        help="the text of a tag's lines, which may name {clock}, {user_id} and {count}",
    )
    payments.set_defaults(run=_run_transaction_monitor)

    feed = commands.add_parser(
        "feed-monitor", parents=[records], help="watch raw broker messages"
    )
    feed.set_defaults(run=_run_feed_monitor)

    lines = commands.add_parser(
        "line-monitor", parents=[monitor], help="watch key,value lines"
    )
    lines.add_argument("--strict", action="store_true", help="fail on a malformed line")
    lines.set_defaults(run=_run_line_monitor)

    query = commands.add_parser("query", help="run a ready-made query")
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument("data_dir", help="a folder of <table>.parquet")
    query.add_argument(
        "--output", help="a new Parquet folder; without it, some rows are shown"
    )
    query.set_defaults(run=_run_query)

    commands.add_parser("list", help="list the ready-made queries").set_defaults(
        run=_list_queries
    )
    return parser


def _session() -> SparkSession:
    return SparkSession.builder.getOrCreate()


def _run_login_monitor(options: argparse.Namespace) -> None:
    where = (_session(), options.input, options.output, options.format)
    if options.mode == "batch":
        login_monitor.run_monitor(*where)
    else:
        _run_jobs(options, login_monitor.monitor_job(*where, options.delay_ms))


def _run_transaction_monitor(options: argparse.Namespace) -> None:
    if options.wall_clock and options.mode == "batch":
        raise SystemExit("--wall-clock needs a streaming --mode")
    where = (_session(), options.input, options.output, options.format)
    style = transaction_monitor.Style(options.time_zone, dict(options.template))
    if options.mode == "batch":
        transaction_monitor.run_monitor(*where, style)
    elif options.wall_clock:
        _run_jobs(options, transaction_monitor.wall_clock_job(*where, style))
    else:
        _run_jobs(
            options, transaction_monitor.monitor_job(*where, options.delay_ms, style)
        )


def _run_feed_monitor(options: argparse.Namespace) -> None:
    if options.mode == "batch":
        raise SystemExit("feed-monitor needs a streaming --mode")
    where = (_session(), options.input, options.output, options.format)
    _run_jobs(options, *feed_monitor.monitor_jobs(*where, options.delay_ms))


def _run_line_monitor(options: argparse.Namespace) -> None:
    where = (_session(), options.input, options.output, options.strict)
    if options.mode == "batch":
        line_monitor.run_monitor(*where)
    else:
        line_monitor.start_monitor(*where, **_trigger(options)).awaitTermination()


def _run_jobs(options: argparse.Namespace, *jobs: EventStream) -> None:
    running = [job.start(**_trigger(options)) for job in jobs]
    try:
        # In turn, so that a failure of any one is raised.
        while not all([query.awaitTermination(1) for query in running]):
            pass
    finally:
        for query in running:
            query.stop()
    if options.mode == "finish":
        for job in jobs:
            job.settle()


def _trigger(options: argparse.Namespace) -> dict:
    if options.mode == "follow":
        return {"processingTime": f"{options.trigger_seconds} seconds"}
    return {"availableNow": True}


def _run_query(options: argparse.Namespace) -> None:
    result = all_queries()[options.name](_session(), options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")

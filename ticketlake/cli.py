"""Command-line interface. Run `python -m ticketlake --help` for usage."""

from __future__ import annotations

import logging
import sys
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

import pyspark
from pyspark.sql import DataFrame, SparkSession

from ticketlake import commands
from ticketlake.errors import TicketLakeError
from ticketlake.jobs import discover_jobs
from ticketlake.maintenance.compaction import TARGET_FILE_BYTES
from ticketlake.plans.feeds import FEEDS, Feed
from ticketlake.plans.layers import BRONZE, LANDING, LAYERS, SILVER
from ticketlake.session import open_session
from ticketlake.sources.pace import LIVE
from ticketlake.streaming.gold import CUMULATIVE, GOLD_MODES
from ticketlake.streaming.progress import progress_logged

Command = Callable[[SparkSession, Namespace], DataFrame | None]

_KAFKA_CONNECTOR = f"org.apache.spark:spark-sql-kafka-0-10_2.13:{pyspark.__version__}"
_FEED_NAMES = ", ".join(feed.name for feed in FEEDS)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command in its own Spark session and return the exit code."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(stream=sys.stdout, format="%(asctime)s %(message)s")
    logging.getLogger("ticketlake").setLevel(logging.INFO)
    spark_conf = dict(options.conf)
    if options.local and getattr(options, "kafka", None):
        spark_conf.setdefault("spark.jars.packages", _KAFKA_CONNECTOR)
    with open_session(options.local, spark_conf) as spark, progress_logged(spark):
        return execute(spark, options)


def execute(spark: SparkSession, options: Namespace) -> int:
    """Run a parsed command, show its result or write it to Parquet, and return the exit code."""
    try:
        result_df = options.command(spark, options)
    except TicketLakeError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if result_df is not None and options.output:
        result_df.write.parquet(options.output)
    elif result_df is not None:
        result_df.show(options.rows, truncate=False)
    return 0


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(
        prog="ticketlake",
        description="Ticketing feeds on Spark, from the broker to gold tables.",
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        help="a Spark setting as NAME=VALUE",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    run_parser = add_command(
        "run",
        commands.run_layers,
        _lake,
        _add_feed_args,
        _add_layer_args,
        _add_optional_broker_args,
        _add_trigger_args,
    )
    run_parser.add_argument(
        "--gold-mode",
        choices=GOLD_MODES,
        default=CUMULATIVE,
        help="what the gold tables cover",
    )
    add_command("watch", commands.watch_feed, _feed, _lake, _add_trigger_args)
    route_parser = add_command(
        "route", commands.route_records, _lake, _add_broker_args, _add_trigger_args
    )
    route_parser.add_argument(
        "--topics", nargs="+", help="the topics to read (default: all)"
    )
    add_command(
        "follow",
        commands.follow_lake,
        _add_stream_job_args,
        _lake,
        _add_optional_broker_args,
        _add_trigger_args,
    )
    add_command(
        "show", commands.read_followed, _add_stream_job_args, _lake, _add_output_args
    )

    add_command(
        "inspect",
        commands.inspect_layers,
        _feed,
        _lake,
        _add_layer_args,
        _add_output_args,
    )
    add_command("report", commands.report_gold, _feed, _lake, _add_output_args)
    add_command(
        "totals", commands.count_layers, _lake, _add_feed_args, _add_output_args
    )

    reset_parser = add_command("reset", commands.reset_layers, _feed, _lake)
    reset_parser.add_argument("layers", nargs="+", choices=LAYERS)
    add_command("unused", commands.list_unused, _lake, _add_feed_args, _add_layer_args)
    add_command("rebuild-gold", commands.rebuild_tables, _feed, _lake)
    catch_up_parser = add_command(
        "catch-up", commands.catch_up, _feed, _add_data_args, _lake, _add_output_args
    )
    catch_up_parser.add_argument(
        "--period",
        choices=("day", "week", "month"),
        default="week",
        help="the intake per batch",
    )
    compact_parser = add_command("compact", commands.compact_layer, _feed, _lake)
    compact_parser.add_argument("layer", choices=(LANDING, BRONZE, SILVER))
    compact_parser.add_argument(
        "--file-megabytes",
        type=int,
        default=TARGET_FILE_BYTES >> 20,
        help="the target file size",
    )
    add_command("refresh-daily", commands.refresh_daily, _lake, _add_output_args)
    reconcile_parser = add_command(
        "reconcile", commands.reconcile_layers, _feed, _lake, _add_output_args
    )
    reconcile_parser.add_argument(
        "--mend", action="store_true", help="replace the faulty rows from landing"
    )
    add_field_parser = add_command("add-field", commands.add_field, _feed, _lake)
    add_field_parser.add_argument(
        "name", help="the field's name in the payload, and its column"
    )
    add_field_parser.add_argument("--type", choices=("string", "int"), default="string")
    erase_parser = add_command("erase", commands.erase_users, _lake)
    erase_parser.add_argument(
        "--cutoff",
        type=_parse_utc_time,
        required=True,
        metavar="TIME",
        help="users seen since then stay",
    )
    add_command(
        "export",
        commands.export_broker,
        _add_data_args,
        _add_broker_args,
        _add_output_args,
    )
    broker_report_parser = add_command(
        "broker-report",
        commands.report_broker,
        _add_data_args,
        _add_broker_args,
        _add_output_args,
    )
    broker_report_parser.add_argument("name", choices=commands.BROKER_REPORTS)
    add_command(
        "publish",
        commands.publish_bronze,
        _add_data_args,
        _add_feed_args,
        _add_broker_args,
    )

    job_parser = add_command("job", commands.run_job, _add_data_args, _add_output_args)
    job_parser.add_argument(
        "name", choices=discover_jobs(), metavar="NAME", help="one of the jobs below"
    )
    job_parser.add_argument(
        "--cutoff",
        type=_parse_utc_time,
        metavar="TIME",
        help="where a job's history ends; UTC by default",
    )
    job_parser.add_argument(
        "--keep-in",
        metavar="FOLDER",
        help="where a job keeps its model or tables (default: scratch)",
    )
    job_parser.epilog = f"jobs:\n{commands.describe_jobs()}"
    return parser


def _lake(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--lake", required=True, metavar="FOLDER", help="the root of the lake"
    )


def _add_data_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--data",
        required=True,
        metavar="FOLDER",
        help="a lake or a folder of exported tables",
    )


def _feed(parser: ArgumentParser) -> None:
    parser.add_argument("feed", type=_parse_feed, help=_FEED_NAMES)


def _add_feed_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--feeds",
        type=_parse_feed,
        nargs="+",
        default=FEEDS,
        help=f"{_FEED_NAMES} (default: all)",
    )


def _add_layer_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--layers", choices=LAYERS, nargs="+", default=LAYERS, help="(default: all)"
    )


def _add_stream_job_args(parser: ArgumentParser) -> None:
    parser.add_argument("name", choices=commands.STREAM_JOBS)


def _add_broker_args(parser: ArgumentParser, required: bool = True) -> None:
    broker_group = parser.add_mutually_exclusive_group(required=required)
    broker_group.add_argument(
        "--kafka", metavar="SERVERS", help="the bootstrap servers of a Kafka cluster"
    )
    broker_group.add_argument(
        "--records", metavar="FOLDER", help="Parquet records that stand in for a broker"
    )
    parser.add_argument(
        "--kafka-option",
        type=_parse_setting,
        action="append",
        default=[],
        help="connector NAME=VALUE",
    )


def _add_optional_broker_args(parser: ArgumentParser) -> None:
    _add_broker_args(parser, required=False)


def _add_trigger_args(parser: ArgumentParser) -> None:
    trigger_group = parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--every", type=float, metavar="SECONDS", help="the time between batches"
    )
    trigger_group.add_argument(
        "--drain", action="store_true", help="work off what is there, then stop"
    )
    parser.add_argument(
        "--max-files",
        type=int,
        default=LIVE.max_files,
        help="per batch; 0 for no limit",
    )
    parser.add_argument(
        "--max-records",
        type=int,
        default=LIVE.max_records,
        help="per Kafka batch; 0 for no limit",
    )


def _add_output_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--rows", type=int, default=100, help="how many rows of the result to show"
    )
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="store the whole result as a new Parquet table instead",
    )


def _parse_feed(name: str) -> Feed:
    for feed in FEEDS:
        if feed.name == name:
            return feed
    raise ArgumentTypeError(f"{name!r} is not one of {_FEED_NAMES}")


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value

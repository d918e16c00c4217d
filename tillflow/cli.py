"""Command-line interface. See ``python -m tillflow --help``."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillflow import serving, upkeep
from tillflow.abuse.rule import CouponRule
from tillflow.analytics.dashboard import HOURLY_METRICS
from tillflow.functions.json_text import to_json_object
from tillflow.jobs import (
    BATCH_JOBS,
    PIPELINES,
    STREAM_JOBS,
    call_job,
    accepts_parameter,
)
from tillflow.plans.catalog import QUERIES
from tillflow.session import build_session, short_lived_work
from tillflow.sources import files, kafka
from tillflow.storage.warehouse import Warehouse
from tillflow.streaming.ingest import TOPICS, read_routed_stream


def _parse_coupon_rule(text: str) -> CouponRule:
    return CouponRule(*map(int, text.split(",")))


# Job parameters exposed as CLI options, as name -> (converter, help text).
_JOB_OPTIONS = {
    "zone": (str, "time zone of the launches' days and hours (default UTC)"),
    "database": (str, "database whose changes are captured (default shop)"),
    "rule": (
        _parse_coupon_rule,
        "coupon rule as window seconds, slide seconds, accounts (default 300,10,3)",
    ),
    "wait_seconds": (
        int,
        "how far apart an order and its lines may arrive (default 600)",
    ),
    "lateness": (
        str,
        "how long bounded jobs wait for late rows (default '10 minutes')",
    ),
    "through": (
        date.fromisoformat,
        "last complete day of arrivals for launch_loads (default all but the newest)",
    ),
}


def _get_job_options(jobs: Sequence[Callable], args: Namespace) -> dict:
    """Return the job options set on the command line. Exit if one is not accepted by any of the jobs."""
    options = {
        name: getattr(args, name)
        for name in _JOB_OPTIONS
        if getattr(args, name, None) is not None
    }
    for name in options:
        if not any(accepts_parameter(job, name) for job in jobs):
            raise SystemExit(f"none of these jobs takes --{name.replace('_', '-')}")
    return options


def _open_stream(warehouse: Warehouse, args: Namespace, name: str) -> DataFrame:
    if args.routed and name in TOPICS:
        return read_routed_stream(warehouse, name)
    if args.kafka:
        return kafka.read_kafka_stream(
            warehouse.spark, args.kafka, TOPICS.get(name, name), name
        )
    if args.data is None:
        raise SystemExit(f"give --data or --kafka as the source of {name}")
    return files.read_file_stream(
        warehouse.spark, args.data, name, args.format, args.files_per_batch
    )


def _print_json(df: DataFrame) -> None:
    for (text,) in df.select(to_json_object("*")).collect():
        print(text)


def _print_obsolete_files(paths: Sequence[str]) -> None:
    if paths:
        print("These files of earlier runs should now be deleted:", *paths, sep="\n")


def _await_or_run_maintenance(warehouse: Warehouse, args: Namespace) -> None:
    if not args.drain:
        warehouse.spark.streams.awaitAnyTermination()
    elif args.keep_days is not None:
        _print_obsolete_files(
            upkeep.compact_and_expire(warehouse.opened_tables(), args.keep_days)
        )


def _cmd_stream(spark: SparkSession, args: Namespace) -> None:
    warehouse = Warehouse(spark, args.warehouse, args.keep_days)
    jobs = [STREAM_JOBS[name] for name in args.jobs]
    options = _get_job_options(jobs, args)
    for job in jobs:
        query = call_job(
            job,
            partial(_open_stream, warehouse, args),
            warehouse,
            drain=args.drain,
            **options,
        )
        if args.drain:
            query.awaitTermination()
    _await_or_run_maintenance(warehouse, args)


def _cmd_path(spark: SparkSession, args: Namespace) -> None:
    warehouse = Warehouse(spark, args.warehouse, args.keep_days)
    call_job(
        PIPELINES[args.name],
        partial(_open_stream, warehouse, args),
        warehouse,
        drain=args.drain,
    )
    _await_or_run_maintenance(warehouse, args)


def _cmd_publish(spark: SparkSession, args: Namespace) -> None:
    warehouse = Warehouse(spark, args.warehouse)
    messages = warehouse.topic(args.topic).stream()
    checkpoint = warehouse.checkpoint(f"publish_{args.topic}")
    kafka.start_publishing(
        messages, args.kafka, args.topic, checkpoint
    ).awaitTermination()


def _cmd_load(spark: SparkSession, args: Namespace) -> None:
    jobs = [BATCH_JOBS[name] for name in args.jobs]
    options = _get_job_options(jobs, args)
    open_input = partial(files.read_input, spark, args.data, file_format=args.format)
    for job in jobs:
        call_job(job, open_input, Warehouse(spark, args.warehouse), **options)


def _cmd_query(spark: SparkSession, args: Namespace) -> None:
    result = QUERIES[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _cmd_cards(spark: SparkSession, args: Namespace) -> None:
    _print_json(serving.get_daily_kpis(Warehouse(spark, args.warehouse), args.date))


def _cmd_hours(spark: SparkSession, args: Namespace) -> None:
    _print_json(
        serving.get_hourly_metric(
            Warehouse(spark, args.warehouse), args.metric, args.date
        )
    )


def _cmd_search(spark: SparkSession, args: Namespace) -> None:
    _print_json(
        serving.search_sales(
            Warehouse(spark, args.warehouse),
            args.date,
            args.keyword,
            args.page,
            args.size,
        )
    )


def _cmd_compact(spark: SparkSession, args: Namespace) -> None:
    getattr(Warehouse(spark, args.warehouse), args.table).compact(args.output)


def _cmd_upkeep(spark: SparkSession, args: Namespace) -> None:
    warehouse = Warehouse(spark, args.warehouse)
    tables = [
        *map(warehouse.topic, TOPICS.values()),
        *(getattr(warehouse, name) for name in Warehouse.table_names()),
    ]
    _print_obsolete_files(upkeep.compact_and_expire(tables, args.keep_days))


def _cmd_erase(spark: SparkSession, args: Namespace) -> None:
    change_feed = files.read_input(spark, args.data, "change_feed")
    _print_obsolete_files(
        upkeep.erase_deleted_accounts(change_feed, Warehouse(spark, args.warehouse))
    )


def _add_command(
    subparsers, name: str, handler: Callable, summary: str, warehouse: bool = True
) -> ArgumentParser:
    parser = subparsers.add_parser(name, help=summary, description=summary)
    parser.set_defaults(run=handler, routed=False)
    if warehouse:
        parser.add_argument(
            "--warehouse", required=True, help="root folder of the stored tables"
        )
    return parser


def _add_job_arguments(parser: ArgumentParser, jobs: dict[str, Callable]) -> None:
    parser.add_argument(
        "jobs", nargs="+", choices=jobs, metavar="job", help=", ".join(jobs)
    )
    for name, (converter, help_text) in _JOB_OPTIONS.items():
        if any(accepts_parameter(job, name) for job in jobs.values()):
            parser.add_argument(
                f"--{name.replace('_', '-')}", type=converter, help=help_text
            )


def _add_job_commands(subparsers) -> None:
    stream_parser = _add_command(
        subparsers, "stream", _cmd_stream, "run streaming jobs"
    )
    _add_job_arguments(stream_parser, STREAM_JOBS)
    stream_parser.add_argument(
        "--routed",
        action="store_true",
        help="read the routed streams from the warehouse's topics",
    )

    path_parser = _add_command(
        subparsers,
        "path",
        _cmd_path,
        "run all streaming stages from a raw feed to a table",
    )
    path_parser.add_argument("name", choices=PIPELINES)

    load_parser = _add_command(subparsers, "load", _cmd_load, "run batch jobs")
    _add_job_arguments(load_parser, BATCH_JOBS)

    for parser in (stream_parser, path_parser, load_parser):
        parser.add_argument(
            "--data", required=parser is load_parser, help="folder with the inputs"
        )
        parser.add_argument(
            "--format", default="parquet", choices=("parquet", "json", "orc")
        )
    for parser in (stream_parser, path_parser):
        parser.add_argument(
            "--kafka",
            metavar="SERVERS",
            help="read the inputs from these brokers instead",
        )
        parser.add_argument(
            "--drain",
            action="store_true",
            help="work off what has arrived, job by job, and stop",
        )
        parser.add_argument(
            "--files-per-batch",
            type=int,
            help="how much of a backlog one batch may take",
        )
        parser.add_argument(
            "--keep-days",
            type=int,
            help="expire consumed messages of topics after so many days",
        )

    publish_parser = _add_command(
        subparsers, "publish", _cmd_publish, "forward a topic of the warehouse to Kafka"
    )
    publish_parser.add_argument("topic", choices=TOPICS.values())
    publish_parser.add_argument("--kafka", metavar="SERVERS", required=True)

    upkeep_parser = _add_command(
        subparsers,
        "upkeep",
        _cmd_upkeep,
        "merge small files and expire consumed messages",
    )
    upkeep_parser.add_argument(
        "--keep-days", type=int, default=upkeep.DEFAULT_RETENTION_DAYS
    )

    erase_parser = _add_command(
        subparsers,
        "erase",
        _cmd_erase,
        "erase the accounts that the change feed deletes",
    )
    erase_parser.add_argument(
        "--data", required=True, help="folder with the change feed"
    )

    compact_parser = _add_command(
        subparsers, "compact", _cmd_compact, "copy a table into few large files"
    )
    compact_parser.add_argument("table", choices=Warehouse.table_names())
    compact_parser.add_argument(
        "--output", required=True, help="new folder for the copy"
    )


def _add_serving_commands(subparsers) -> None:
    subparsers.add_parser("list", help="list the ready-made queries")

    query_parser = _add_command(
        subparsers, "query", _cmd_query, "run a ready-made query", warehouse=False
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument("--data", required=True, help="folder with the inputs")
    query_parser.add_argument(
        "--output",
        help="new folder for the whole result; without it the first rows are shown",
    )

    cards_parser = _add_command(
        subparsers,
        "cards",
        _cmd_cards,
        "a day's active devices, new devices and order amount",
    )

    hours_parser = _add_command(
        subparsers,
        "hours",
        _cmd_hours,
        "a metric by hour, for a day and the day before",
    )
    hours_parser.add_argument("metric", choices=HOURLY_METRICS)

    search_parser = _add_command(
        subparsers, "search", _cmd_search, "a day's sales that match a keyword"
    )
    search_parser.add_argument("keyword")
    search_parser.add_argument("--page", type=int, default=1)
    search_parser.add_argument("--size", type=int, default=10)

    for parser in (cards_parser, hours_parser, search_parser):
        parser.add_argument("--date", required=True, type=date.fromisoformat)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command and clean up its intermediate results on exit."""
    parser = ArgumentParser(
        prog="tillflow", description="Analytics for an online shop, as Spark jobs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    _add_job_commands(subparsers)
    _add_serving_commands(subparsers)
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillflow").setLevel(logging.INFO)
    spark = build_session(f"tillflow {args.command}")
    with short_lived_work(spark):
        args.run(spark, args)

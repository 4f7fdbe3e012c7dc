"""Run the invoice jobs from a shell or a scheduler."""

import argparse
import json
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.catalog import PLAN_REGISTRY
from ledgerlake.functions.dates import parse_date
from ledgerlake.jobs import database as database_jobs
from ledgerlake.jobs.export import correct_summary, export_months, refresh_day
from ledgerlake.jobs.messages import publish_invoices
from ledgerlake.operators import mock_data
from ledgerlake.operators.messages import OPS, SNAPSHOT
from ledgerlake.operators.periods import filter_before_date
from ledgerlake.schemas import INVOICE_TOPIC, MONTHLY_INVOICES
from ledgerlake.session import build_session, object_store_settings
from ledgerlake.sources import compaction
from ledgerlake.sources.batches import BatchTable
from ledgerlake.sources.database import (
    DEFAULT_BATCH_SIZE,
    DEFAULT_CONNECTIONS,
    POSTGRES_DRIVER,
    Database,
)
from ledgerlake.sources.invoice_store import InvoiceStore
from ledgerlake.sources.monthly import GroupedSummaryTable, MonthlyTable, SummaryTable
from ledgerlake.sources.tables import (
    create_table,
    read_table,
    read_tables,
    stream_table,
)
from ledgerlake.sources.topics import FolderTopic, KafkaTopic
from ledgerlake.streaming import (
    alerts,
    consumer,
    feeds,
    outbox,
    published,
    replica,
    sessions,
    totals,
)
from ledgerlake.streaming.job import StreamJob, run_until_stopped
from ledgerlake.workspace import scratch_path

PASSWORD_ENV_VAR = "LEDGERLAKE_DB_PASSWORD"

Arguments = argparse.Namespace


def _build_database(args: Arguments) -> Database:
    return Database(args.url, args.driver, args.user, os.environ.get(PASSWORD_ENV_VAR))


def _build_topic(args: Arguments) -> KafkaTopic | FolderTopic:
    if args.kafka:
        return KafkaTopic(args.kafka, args.topic, options=dict(args.kafka_option))
    return FolderTopic(args.folder)


def _build_summary_table(spark: SparkSession, args: Arguments) -> MonthlyTable:
    return (GroupedSummaryTable if args.by_business else SummaryTable)(
        spark, args.summary
    )


def _get_data_dir(args: Arguments) -> str:
    if not args.data:
        raise SystemExit("this job needs --data")
    return args.data


def _invoices(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_table(spark, _get_data_dir(args), "invoices")


def _customers(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_table(spark, _get_data_dir(args), "customers")


def _read_invoice_history(spark: SparkSession, args: Arguments) -> DataFrame:
    invoices = _invoices(spark, args)
    return (
        filter_before_date(invoices, args.history_end) if args.history_end else invoices
    )


def _write_or_show(rows: DataFrame, args: Arguments) -> None:
    if args.result:
        rows.write.parquet(args.result)
    else:
        rows.show(args.show, truncate=False)


STREAM_JOBS: dict[str, Callable[[SparkSession, Arguments], StreamJob]] = {
    "landing": lambda spark, args: consumer.TopicLanding(spark, args.output),
    "replica": lambda spark, args: replica.ReplicaMerge(
        args.output, _invoices(spark, args)
    ),
    "summary": lambda spark, args: totals.LiveSummary(spark, args.output),
    "corrected-summary": lambda spark, args: totals.CorrectedSummary(
        args.output, _invoices(spark, args)
    ),
    "tables": lambda spark, args: published.LiveTables(
        args.output, _invoices(spark, args)
    ),
    "hourly": lambda spark, args: totals.HourlyMetrics(spark, args.output),
    "feed": lambda spark, args: feeds.create_invoice_feed_job(
        args.output, _customers(spark, args)
    ),
    "risk": lambda spark, args: feeds.create_risk_scoring_job(
        args.output, _read_invoice_history(spark, args)
    ),
    "fraud": lambda spark, args: feeds.create_fraud_scoring_job(
        args.output,
        _read_invoice_history(spark, args),
        args.model or f"{args.output}/model",
    ),
    "outbox": lambda spark, args: outbox.NotificationOutbox(
        args.output, _invoices(spark, args), _customers(spark, args)
    ),
    "sessions": lambda spark, args: sessions.BillingSessions(spark, args.output),
    "velocity": lambda spark, args: alerts.VelocityAlerts(spark, args.output),
    "first-trades": lambda spark, args: alerts.FirstTrades(
        args.output, _read_invoice_history(spark, args)
    ),
    "account-changes": lambda spark, args: alerts.AccountChangeAlerts(
        args.output, stream_table(spark, _get_data_dir(args), "portal_activity")
    ),
}


def export(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the stored summary for the months of one or more run dates."""
    export_months(
        _invoices(spark, args), _build_summary_table(spark, args), args.run_dates
    )


def refresh(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the run date's month from the invoices dated up to that day."""
    refresh_day(
        _invoices(spark, args), _build_summary_table(spark, args), args.run_date
    )


def export_from_database(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the run date's month from the invoices in the database."""
    database = _build_database(args)
    table = _build_summary_table(spark, args)
    if args.offload:
        database_jobs.export_month_in_spark(
            database, table, args.run_date, slices=args.connections
        )
    else:
        database_jobs.export_month_in_database(database, table, args.run_date)


def correct(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the stored months that the topic's changes touch."""
    correct_summary(
        _invoices(spark, args),
        _build_topic(args).read(spark),
        _build_summary_table(spark, args),
    )


def sql(spark: SparkSession, args: Arguments) -> None:
    """Query the stored summary, which is named invoice_by_business."""
    _write_or_show(SummaryTable(spark, args.summary).sql(args.query), args)


def extract(spark: SparkSession, args: Arguments) -> None:
    """Copy the database's invoices into the data folder, partitioned by month."""
    table = MonthlyTable(spark, f"{args.data}/invoices.parquet", MONTHLY_INVOICES)
    database_jobs.extract_invoices(
        _build_database(args), table, slices=args.connections
    )


def insert(spark: SparkSession, args: Arguments) -> None:
    """Insert the data folder's customers and invoices into the database."""
    if args.create_tables:
        database_jobs.create_tables(spark, _build_database(args))
    database_jobs.bulk_append(
        *read_tables(spark, args.data, "customers", "invoices"),
        _build_database(args),
        BatchTable(spark, args.quarantine, database_jobs.HELD_BACK_INVOICES),
        batch_size=args.batch_size,
        connections=args.connections,
    )


def seed(spark: SparkSession, args: Arguments) -> None:
    """Create mock customers and invoices in the data folder."""
    end_time = args.end_time or datetime.now(UTC).replace(tzinfo=None)
    invoices = mock_data.mock_invoices(
        spark, end_time, args.invoices, args.customers, args.seed
    )
    create_table(
        mock_data.mock_customers(spark, args.customers, args.seed),
        args.data,
        "customers",
    )
    create_table(invoices, args.data, "invoices")


def index(spark: SparkSession, args: Arguments) -> None:
    """Store the invoices for lookup by id."""
    InvoiceStore(spark, args.store).write(_invoices(spark, args), args.buckets)


def lookup(spark: SparkSession, args: Arguments) -> None:
    """Fetch invoices by id from a store that the index command made, or from a replica that a stream keeps."""
    if args.replica:
        _write_or_show(replica.lookup_in_replica(spark, args.replica, args.ids), args)
    else:
        _write_or_show(InvoiceStore(spark, args.store).find(args.ids), args)


def compact(spark: SparkSession, args: Arguments) -> None:
    """Merge the small files of a table that a stream appends to. Stop the stream first."""
    compaction.compact(spark, args.table, args.target_bytes)


def publish(spark: SparkSession, args: Arguments) -> None:
    """Publish every invoice as a change message."""
    publish_invoices(
        _invoices(spark, args), _build_topic(args), args.topic, args.op, args.lsn
    )


def consume(spark: SparkSession, args: Arguments) -> None:
    """Print or store each message of the invoice topic as a flat row."""
    if args.sink != "console" and not args.output:
        raise SystemExit(f"the {args.sink} sink needs --output")
    job = consumer.InvoiceConsumer(
        spark, args.output or scratch_path(spark, "consumer"), args.sink, args.topic
    )
    run_until_stopped(job.start(_build_topic(args).stream(spark), args.interval))


def stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job. It resumes from the progress saved under --output."""
    job = STREAM_JOBS[args.job](spark, args)
    run_until_stopped(job.start(_build_topic(args).stream(spark), args.interval))
    if args.result or args.show:
        _write_or_show(job.read(), args)


def run(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made analysis on the data folder."""
    _write_or_show(PLAN_REGISTRY[args.plan](spark, args.data, **dict(args.set)), args)


def _assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _parameter(text: str) -> tuple[str, object]:
    name, value = _assignment(text)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _add_key_value_option(
    parser: argparse.ArgumentParser,
    option: str,
    meaning: str,
    parse: Callable = _assignment,
) -> None:
    parser.add_argument(
        option,
        type=parse,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=meaning,
    )


def _data_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--data", required=True, help="folder that holds <table>.parquet"
    )


def _summary_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--summary", required=True, help="root of the stored summary")
    parser.add_argument(
        "--by-business", action="store_true", help="divide each month by business"
    )


def _database_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--url", required=True, help="JDBC address")
    parser.add_argument("--driver", default=POSTGRES_DRIVER, help="JDBC class")
    parser.add_argument("--user", help=f"the password is read from ${PASSWORD_ENV_VAR}")
    parser.add_argument("--connections", type=int, default=DEFAULT_CONNECTIONS)


def _topic_options(parser: argparse.ArgumentParser) -> None:
    place = parser.add_mutually_exclusive_group(required=True)
    place.add_argument("--kafka", metavar="SERVERS", help="bootstrap servers")
    place.add_argument("--folder", help="folder of archived messages")
    _add_key_value_option(
        parser, "--kafka-option", "further option of Spark's Kafka connector"
    )
    parser.set_defaults(topic=INVOICE_TOPIC)


def _interval_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--interval", help='such as "10 seconds"; without it the job ends once drained'
    )


def _result_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--result", help="new folder to write the result to as Parquet")
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print when there is no --result"
    )


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands. The chosen one is in ``action``."""
    parser = argparse.ArgumentParser(prog="ledgerlake", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not name one"
    )
    parser.add_argument(
        "--object-store", metavar="URL", help="S3-compatible endpoint for s3a:// paths"
    )
    _add_key_value_option(
        parser, "--conf", "Spark setting that replaces a recommended one"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(action: Callable, *option_sets: Callable) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            action.__name__.replace("_", "-"),
            help=action.__doc__,
            description=action.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        sub.set_defaults(action=action)
        for add_options in option_sets:
            add_options(sub)
        return sub

    command(export, _data_options, _summary_options).add_argument(
        "run_dates", type=parse_date, nargs="+"
    )
    command(refresh, _data_options, _summary_options).add_argument(
        "run_date", type=parse_date
    )
    command(correct, _data_options, _topic_options, _summary_options)
    command(extract, _data_options, _database_options)

    sub = command(export_from_database, _database_options, _summary_options)
    sub.add_argument(
        "--offload",
        action="store_true",
        help="let Spark, not the database, add up the month",
    )
    sub.add_argument("run_date", type=parse_date)

    sub = command(sql, _result_options)
    sub.add_argument("--summary", required=True, help="root of the stored summary")
    sub.add_argument("query")

    sub = command(insert, _data_options, _database_options)
    sub.add_argument(
        "--quarantine", required=True, help="folder for invoices with an unknown party"
    )
    sub.add_argument("--batch-size", type=int, default=DEFAULT_BATCH_SIZE)
    sub.add_argument("--create-tables", action="store_true")

    sub = command(seed, _data_options)
    sub.add_argument("--customers", type=int, default=mock_data.DEFAULT_CUSTOMERS)
    sub.add_argument("--invoices", type=int, default=mock_data.DEFAULT_INVOICES)
    sub.add_argument(
        "--end-time", type=datetime.fromisoformat, help="UTC; now by default"
    )
    sub.add_argument("--seed", type=int, default=0)

    sub = command(index, _data_options)
    sub.add_argument("--store", required=True)
    sub.add_argument(
        "--buckets", type=int, help="chosen from the size of the table by default"
    )

    sub = command(lookup, _result_options)
    place = sub.add_mutually_exclusive_group(required=True)
    place.add_argument("--store")
    place.add_argument("--replica", help="the --output of the replica stream")
    sub.add_argument("ids", type=int, nargs="+")

    sub = command(compact)
    sub.add_argument("--target-bytes", type=int, default=compaction.TARGET_FILE_BYTES)
    sub.add_argument("table")

    sub = command(publish, _data_options, _topic_options)
    sub.add_argument("--topic")
    sub.add_argument("--op", choices=OPS, default=SNAPSHOT)
    sub.add_argument(
        "--lsn",
        type=int,
        help="log position; by default 0 for a snapshot, else the topic's next",
    )

    sub = command(consume, _topic_options, _interval_option)
    sub.add_argument("--topic")
    sub.add_argument(
        "--sink",
        choices=("console", "parquet", "orc", "json", "csv"),
        default="console",
    )
    sub.add_argument("--output", help="folder for the rows and the saved progress")

    sub = command(stream, _topic_options, _interval_option, _result_options)
    sub.set_defaults(show=0)
    sub.add_argument("job", choices=STREAM_JOBS)
    sub.add_argument(
        "--data",
        help="folder that holds <table>.parquet, for the jobs that read tables",
    )
    sub.add_argument(
        "--output", required=True, help="folder for the job's tables and saved progress"
    )
    sub.add_argument(
        "--history-end", type=parse_date, help="count only earlier invoices as history"
    )
    sub.add_argument(
        "--model", help="folder of a saved fraud model; <output>/model by default"
    )

    sub = command(run, _data_options, _result_options)
    sub.add_argument("plan", choices=PLAN_REGISTRY, metavar="PLAN")
    _add_key_value_option(
        sub, "--set", "parameter of the plan, as JSON or plain text", _parameter
    )
    sub.epilog = "plans:\n" + "\n".join(
        f"  {name:29} {plan.__doc__}" for name, plan in PLAN_REGISTRY.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Check the arguments, and only then start Spark and run the command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("ledgerlake").setLevel(logging.INFO)
    settings = object_store_settings(args.object_store) if args.object_store else {}
    with build_session(args.master, settings | dict(args.conf)) as spark:
        args.action(spark, args)

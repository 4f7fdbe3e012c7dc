"""Plans that run the streaming jobs until all archived messages are processed.

Rerunning a plan with the same ``output`` resumes from its checkpoint. To consume a live topic,
start the job directly on ``KafkaTopic.stream``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, input_file_name, sha2

from ledgerlake.functions.money import total
from ledgerlake.models.fraud import FraudModel
from ledgerlake.operators.change_log import extract_valid_changes
from ledgerlake.operators.parties import explode_by_role
from ledgerlake.operators.periods import filter_before_date
from ledgerlake.operators.risk import RiskModel, amount_over_mean
from ledgerlake.operators.summary import ROLE_TOTALS
from ledgerlake.plans.defaults import STREAM_START, resolve_output_dir
from ledgerlake.schemas import MESSAGE_KEYS, MONTH
from ledgerlake.sources import compaction
from ledgerlake.sources.tables import read_table, read_tables, stream_table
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
from ledgerlake.streaming.archive import replay_archive_in_steps
from ledgerlake.workspace import materialize


def _read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "invoice_messages")


def consume_invoice_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flatten each message from the invoice topic and write it to Parquet."""
    job = consumer.InvoiceConsumer(
        spark, resolve_output_dir(spark, output), sink="parquet"
    )
    return job.drain(_read_message_stream(spark, data_dir))


def consume_stream_restart(
    spark: SparkSession, data_dir: str, steps: int = 2, output: str | None = None
) -> DataFrame:
    """Ingest each message into a durable table exactly once, restarting the query between steps."""
    job = consumer.TopicLanding(spark, resolve_output_dir(spark, output))
    return job.replay(data_dir, steps)


def replica_merge_stream(
    spark: SparkSession, data_dir: str, steps: int = 2, output: str | None = None
) -> DataFrame:
    """Merge CDC events into the invoice replica, restarting the query between steps."""
    job = replica.ReplicaMerge(
        resolve_output_dir(spark, output), read_table(spark, data_dir, "invoices")
    )
    return job.replay(data_dir, steps)


def lookup_current_invoices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the invoice replica, then look up every requested or changed invoice ID."""
    invoices, lookups, messages = read_tables(
        spark, data_dir, "invoices", "invoice_lookups", "invoice_messages"
    )
    root = resolve_output_dir(spark, output)
    replica.ReplicaMerge(root, invoices).drain(_read_message_stream(spark, data_dir))
    lookup_ids = lookups.select("invoice_id").union(
        extract_valid_changes(messages).select("invoice_id")
    )
    return replica.lookup_in_replica(
        spark, root, materialize(lookup_ids.distinct(), "asked")
    )


def publish_live_tables(
    spark: SparkSession, data_dir: str, steps: int = 2, output: str | None = None
) -> DataFrame:
    """Publish the current invoices and summary as plain Parquet, and return per-business aggregates of both."""
    job = published.LiveTables(
        resolve_output_dir(spark, output), read_table(spark, data_dir, "invoices")
    )
    job.replay(data_dir, steps)
    summary_totals = (
        job.published.read()
        .groupBy("business_id")
        .agg(
            count("*").alias("summary_rows"),
            F.max(MONTH).alias("last_month"),
            *(total(name).alias(name) for name in ROLE_TOTALS),
        )
    )
    role_counts = (
        explode_by_role(job.published_invoices.read())
        .groupBy(col("business_id").alias("party"))
        .agg(
            count_if("is_issuer").alias("issued_count"),
            count_if(~col("is_issuer")).alias("received_count"),
        )
    )
    joined = summary_totals.join(
        role_counts, col("business_id").eqNullSafe(col("party")), "left"
    )
    return joined.drop("party").fillna(0, ["issued_count", "received_count"])


def compact_stream_table(
    spark: SparkSession,
    data_dir: str,
    steps: int = 4,
    target_bytes: int = compaction.TARGET_FILE_BYTES,
    output: str | None = None,
) -> DataFrame:
    """Archive all records partitioned by day, compact halfway and at the end, and list the stored records."""
    job = consumer.TopicArchive(spark, resolve_output_dir(spark, output))
    for step, messages in enumerate(
        replay_archive_in_steps(spark, data_dir, job.root, steps, topic=None), 1
    ):
        job.start(messages).awaitTermination()
        if step == steps // 2:
            compaction.compact(spark, job.table.root, target_bytes)
    compaction.compact(spark, job.table.root, target_bytes)
    archived = job.read()
    files = archived.select("sent_on", input_file_name().alias("file")).distinct()
    daily_file_counts = materialize(
        files.groupBy("sent_on").agg(count("*").alias("day_files")), "days"
    )
    digest = sha2("msg_value", 256).alias("value_sha256")
    return archived.join(daily_file_counts, "sent_on").select(
        *MESSAGE_KEYS, "sent_on", digest, "day_files"
    )


def live_summary(
    spark: SparkSession, data_dir: str, steps: int = 2, output: str | None = None
) -> DataFrame:
    """Incrementally update the monthly totals of new invoices, restarting the query between steps."""
    job = totals.LiveSummary(spark, resolve_output_dir(spark, output))
    return job.replay(data_dir, steps)


def live_summary_corrected(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally apply inserts, updates and deletes to the full monthly summary."""
    job = totals.CorrectedSummary(
        resolve_output_dir(spark, output), read_table(spark, data_dir, "invoices")
    )
    return job.drain(_read_message_stream(spark, data_dir))


def live_hourly_kpis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the platform's hourly KPIs."""
    return totals.HourlyMetrics(spark, resolve_output_dir(spark, output)).drain(
        _read_message_stream(spark, data_dir)
    )


def new_invoice_feed(
    spark: SparkSession,
    data_dir: str,
    include_snapshot: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Emit each new invoice exactly once, enriched with the issuer and receiver names."""
    customers = read_table(spark, data_dir, "customers")
    job = feeds.create_invoice_feed_job(
        resolve_output_dir(spark, output), customers, include_snapshot
    )
    return job.drain(_read_message_stream(spark, data_dir))


def notification_outbox(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one notification per change event and party to the outbox."""
    invoices, customers = read_tables(spark, data_dir, "invoices", "customers")
    job = outbox.NotificationOutbox(
        resolve_output_dir(spark, output), invoices, customers
    )
    return job.drain(_read_message_stream(spark, data_dir))


def score_new_invoices(
    spark: SparkSession,
    data_dir: str,
    history_end: str | date = STREAM_START,
    output: str | None = None,
    *,
    model: RiskModel = amount_over_mean,
) -> DataFrame:
    """Score each new invoice with a risk model. The default divides its amount by the issuer's historical mean."""
    history = filter_before_date(read_table(spark, data_dir, "invoices"), history_end)
    return feeds.create_risk_scoring_job(
        resolve_output_dir(spark, output), history, model
    ).drain(_read_message_stream(spark, data_dir))


def stream_model_scoring(
    spark: SparkSession,
    data_dir: str,
    history_end: str | date = STREAM_START,
    output: str | None = None,
) -> DataFrame:
    """Score each new invoice with the saved fraud model, training it on the first run."""
    invoices, reviews = read_tables(spark, data_dir, "invoices", "risk_reviews")
    root = resolve_output_dir(spark, output)
    model_root = f"{root}/model"
    if not FraudModel.is_saved(spark, model_root):
        FraudModel.train(invoices, reviews, history_end).save(spark, model_root)
    job = feeds.create_fraud_scoring_job(
        root, filter_before_date(invoices, history_end), model_root
    )
    return job.drain(_read_message_stream(spark, data_dir))


def stream_velocity_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Raise an alert when an issuer creates five or more invoices within a ten-minute sliding window."""
    return alerts.VelocityAlerts(spark, resolve_output_dir(spark, output)).drain(
        _read_message_stream(spark, data_dir)
    )


def stream_billing_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group each issuer's new invoices into billing sessions."""
    return sessions.BillingSessions(spark, resolve_output_dir(spark, output)).drain(
        _read_message_stream(spark, data_dir)
    )


def stream_first_trades(
    spark: SparkSession,
    data_dir: str,
    history_end: str | date = STREAM_START,
    output: str | None = None,
) -> DataFrame:
    """Flag the first invoice for each previously unseen issuer-receiver pair."""
    history = filter_before_date(read_table(spark, data_dir, "invoices"), history_end)
    return alerts.FirstTrades(resolve_output_dir(spark, output), history).drain(
        _read_message_stream(spark, data_dir)
    )


def stream_account_change_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Raise an alert when an invoice is created shortly after its issuer changed bank account."""
    job = alerts.AccountChangeAlerts(
        resolve_output_dir(spark, output),
        stream_table(spark, data_dir, "portal_activity"),
    )
    return job.drain(_read_message_stream(spark, data_dir))

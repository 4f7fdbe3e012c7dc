"""Batch analyses of archived change data capture (CDC) messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerlake.jobs.messages import publish_invoices, recover_messages
from ledgerlake.operators import change_log, messages
from ledgerlake.plans.defaults import SNAPSHOT_TIME, resolve_output_dir
from ledgerlake.schemas import INVOICE_COLUMNS, INVOICE_TOPIC
from ledgerlake.sources.batches import BatchTable
from ledgerlake.sources.tables import publish_table, read_table, read_tables
from ledgerlake.sources.topics import FolderTopic


def publish_invoice_changes(
    spark: SparkSession,
    data_dir: str,
    topic: str = INVOICE_TOPIC,
    op: str = messages.SNAPSHOT,
    lsn: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Publish every invoice as a change message, and return the messages as a consumer reads them."""
    destination = FolderTopic(resolve_output_dir(spark, output))
    publish_invoices(
        read_table(spark, data_dir, "invoices"), destination, topic, op, lsn
    )
    return messages.flatten_invoices(destination.read(spark), topic).select(
        "invoice_id",
        "topic",
        col("msg_key").cast("string"),
        col("msg_value").cast("string"),
        "op",
        "issue_date_unixts",
        "issuer_id",
        "receiver_id",
        "amount_usd",
    )


def decode_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the messages as typed change records, and quarantine corrupt messages with their raw bytes."""
    output_dir = resolve_output_dir(spark, output)
    raw_messages = read_table(spark, data_dir, "invoice_messages")
    decoded = publish_table(
        messages.decode_for_quarantine(raw_messages), output_dir, "changes"
    )
    publish_table(
        decoded.filter("is_corrupt").select(*messages.CORRUPT_MESSAGES.names),
        output_dir,
        "quarantine",
    )
    return decoded.select(
        "msg_partition", "msg_offset", "is_corrupt", *change_log.CHANGE_COLUMNS
    )


def recover_corrupt_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repair messages with a binary-encoded amount or missing envelope, and republish them in the standard format."""
    output_dir = resolve_output_dir(spark, output)
    corrupt_messages = messages.decode_changes(
        read_table(spark, data_dir, "invoice_messages")
    ).filter("is_corrupt")
    quarantine = BatchTable(
        spark, f"{output_dir}/quarantine", messages.CORRUPT_MESSAGES
    )
    report = recover_messages(
        corrupt_messages, FolderTopic(f"{output_dir}/topic"), quarantine
    )
    return report.select(
        "msg_partition",
        "msg_offset",
        "is_recovered",
        "repair",
        "op",
        "lsn",
        *INVOICE_COLUMNS,
    )


def topic_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each topic's messages: sent, retained, tombstones and expired."""
    return messages.topic_message_counts(
        read_table(spark, data_dir, "invoice_messages")
    )


def corrupt_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count corrupt messages by day and error type, to distinguish a broken producer from isolated corruption."""
    return messages.corrupt_message_report(
        read_table(spark, data_dir, "invoice_messages")
    )


def invoice_replica(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild and write the current invoice table using only the change log."""
    replica = change_log.build_invoice_replica(
        read_table(spark, data_dir, "invoice_messages")
    )
    return publish_table(replica, resolve_output_dir(spark, output), "replica")


def invoices_as_of(
    spark: SparkSession, data_dir: str, moment: str = SNAPSHOT_TIME
) -> DataFrame:
    """Return a point-in-time snapshot of the invoices in the change log, for reproducing past reports."""
    return change_log.build_invoice_replica(
        read_table(spark, data_dir, "invoice_messages"), moment
    )


def invoice_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every version of each invoice with its validity interval (SCD Type 2)."""
    history = change_log.build_invoice_history(
        read_table(spark, data_dir, "invoice_messages")
    )
    return publish_table(history, resolve_output_dir(spark, output), "history")


def change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new value of every field changed by an update."""
    return change_log.build_change_audit(
        read_table(spark, data_dir, "invoice_messages")
    )


def replica_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invoices that differ between the replicated table and the change log."""
    return change_log.reconcile_replica(
        *read_tables(spark, data_dir, "invoices", "invoice_messages")
    )


def late_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months that need a backfill because of late-arriving invoices."""
    return change_log.summarize_late_invoices(
        read_table(spark, data_dir, "invoice_messages")
    )


def capture_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily commit-to-topic latency and redelivery counts."""
    return change_log.compute_capture_lag(
        read_table(spark, data_dir, "invoice_messages")
    )

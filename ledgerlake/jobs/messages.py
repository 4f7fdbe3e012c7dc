"""Jobs that write change messages to a topic."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledgerlake.jobs.loading import LOADED_INVOICES, REJECTED_INVOICES, load_invoices
from ledgerlake.operators.messages import (
    CORRUPT_MESSAGES,
    INSERT,
    SNAPSHOT,
    change_message_columns,
    decode_changes,
    encode_changes,
)
from ledgerlake.operators.recovery import repair_messages
from ledgerlake.schemas import ID, INVOICE_COLUMNS, INVOICE_TOPIC, MESSAGE_KEYS
from ledgerlake.sources.batches import BatchTable
from ledgerlake.sources.topics import FolderTopic, KafkaTopic
from ledgerlake.streaming.feeds import create_risk_scoring_job
from ledgerlake.workspace import materialize


def publish_invoices(
    invoices: DataFrame,
    destination: FolderTopic | KafkaTopic,
    topic: str = INVOICE_TOPIC,
    op: str = SNAPSHOT,
    lsn: int | None = None,
) -> None:
    """Publish one change message per invoice.

    For snapshots, ``lsn`` defaults to 0, below all real changes. For other ops it defaults to the maximum LSN retained
    in the topic plus one, so the change is not mistaken for a redelivery. Finding that LSN requires a topic scan.
    """
    if lsn is None and op != SNAPSHOT:
        published = decode_changes(destination.read(invoices.sparkSession), topic)
        lsn = (published.agg(F.max("lsn")).first()[0] or 0) + 1
    destination.publish(encode_changes(invoices, topic, op, lsn or 0))


def recover_messages(
    corrupt: DataFrame, destination: FolderTopic, quarantine: BatchTable
) -> DataFrame:
    """Publish repairable ``CORRUPT_MESSAGES``, quarantine the rest, and return the repair result for each.

    Recovered messages keep their partition and offset, which reruns use to skip those already published.
    """
    repair_results = materialize(
        repair_messages(corrupt.select(*CORRUPT_MESSAGES.names)), "repairs"
    )
    quarantine.commit(
        repair_results.filter(~col("is_recovered")).join(
            quarantine.read(), MESSAGE_KEYS, "left_anti"
        )
    )
    unpublished = repair_results.filter("is_recovered").join(
        destination.read(corrupt.sparkSession), MESSAGE_KEYS, "left_anti"
    )
    destination.add(
        unpublished.withColumns(
            change_message_columns(col("op"), col("lsn"), "committed_at")
        )
    )
    return repair_results


def ingest_and_score(
    raw: DataFrame,
    customers: DataFrame,
    invoices: DataFrame,
    root: str,
    load_time: str | datetime,
) -> DataFrame:
    """Load raw invoices, publish each as an insert, score them from that stream, and return the scores.

    Each stage reads only the previous stage's stored output that it has not yet processed, so the job is safe to
    rerun after an interruption at any point. ``invoices`` is both the initial table snapshot and the scoring history.
    """
    spark = raw.sparkSession
    table = BatchTable(spark, f"{root}/invoices", LOADED_INVOICES)
    table.commit(invoices.withColumn("row_id", lit(None).cast(ID)), 0)
    load_invoices(
        raw,
        customers,
        table,
        BatchTable(spark, f"{root}/quarantine", REJECTED_INVOICES),
        load_time,
    )

    topic = FolderTopic(f"{root}/topic")
    inserts = encode_changes(table.read_batches(table.batches()[1:]), op=INSERT, lsn=1)
    topic.publish(inserts.join(topic.read(spark), "msg_key", "left_anti"))

    scoring_job = create_risk_scoring_job(
        f"{root}/scores", invoices, columns=(*INVOICE_COLUMNS, "risk_score")
    )
    return scoring_job.drain(topic.stream(spark))

"""Derive current state, version history, audits and lag metrics from the invoice CDC log.

A change is identified by its invoice id and log sequence number (``lsn``). The broker may redeliver it
at any later time, so nothing here depends on message order.
"""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    datediff,
    lit,
    struct,
    unix_millis,
    when,
)

from ledgerlake.functions.dates import (
    format_micros,
    truncate_to_month,
    timestamp_literal,
    to_epoch_micros,
)
from ledgerlake.functions.money import amount_total
from ledgerlake.functions.rows import (
    explode_variants,
    concat_matching_names,
    values_at_max,
)
from ledgerlake.operators.messages import DELETE, INSERT, OPS, UPDATE, decode_changes
from ledgerlake.operators.quantiles import exact_percentiles
from ledgerlake.operators.running import (
    count_before,
    max_before,
    min_after,
    with_running_aggregates,
)
from ledgerlake.schemas import DATE, INVOICE_COLUMNS, INVOICE_VALUES, MONTH
from ledgerlake.session import tasks_for
from ledgerlake.workspace import materialize

CHANGE_COLUMNS = ("op", "lsn", "committed_at", *INVOICE_COLUMNS)
ROWS_PER_TASK = 500_000


def extract_valid_changes(messages: DataFrame) -> DataFrame:
    """Decode messages and return the valid changes, including redelivered duplicates."""
    return decode_changes(messages).filter(~col("is_corrupt"))


def deduplicate_changes(messages: DataFrame, ops: Iterable[str] = OPS) -> DataFrame:
    """Return deduplicated valid changes for the given operations. Supports batch and streaming.

    Streaming keeps the id and LSN of every change in state indefinitely, because a watermark would also drop
    first deliveries that arrive late.
    """
    changes = (
        extract_valid_changes(messages)
        .filter(col("op").isin(*ops))
        .select(*CHANGE_COLUMNS)
    )
    return (
        changes.dropDuplicates(["invoice_id", "lsn"])
        if changes.isStreaming
        else changes.distinct()
    )


def new_invoices(messages: DataFrame) -> DataFrame:
    """Return deduplicated invoice inserts with their original values. Supports batch and streaming."""
    return deduplicate_changes(messages, [INSERT])


def extract_timestamped_inserts(messages: DataFrame) -> DataFrame:
    """Return the id, issuer, amount and commit time of inserts with a non-null issuer and commit time."""
    return (
        new_invoices(messages)
        .select("invoice_id", "issuer_id", "amount_usd", "committed_at")
        .dropna()
    )


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the values, ``lsn`` and ``is_deleted`` flag of each invoice's latest change."""
    flagged = changes.withColumn("is_deleted", col("op") == DELETE)
    return flagged.groupBy("invoice_id").agg(
        *values_at_max("lsn", [*INVOICE_VALUES, "lsn", "is_deleted"])
    )


def build_invoice_replica(
    messages: DataFrame, as_of: str | datetime | None = None
) -> DataFrame:
    """Rebuild the non-deleted invoices from the log, each with the LSN of its latest change.

    If ``as_of`` is given, apply only changes known to have been committed by that UTC time.
    """
    changes = extract_valid_changes(messages)
    if as_of is not None:
        changes = changes.filter(col("committed_at") <= timestamp_literal(as_of))
    return latest_changes(changes).filter(~col("is_deleted")).drop("is_deleted")


def apply_changes(
    invoices: DataFrame,
    latest: DataFrame,
    *,
    invoice_count: int | None = None,
    change_count: int | None = None,
) -> DataFrame:
    """Apply the upserts and deletes from ``latest_changes`` to ``invoices``.

    Small change sets are left for Spark to broadcast. Large ones are joined in tasks of about ``ROWS_PER_TASK`` rows:
    Spark sizes tasks by compressed bytes, but sorting and then aggregating the invoices takes ten times as much memory.

    Counting an input recomputes it, so pass approximate row counts if known. They are only used to size the tasks.
    """
    target, changed_ids = invoices.select(*INVOICE_COLUMNS), latest.select("invoice_id")
    change_count = changed_ids.count() if change_count is None else change_count
    if change_count > ROWS_PER_TASK:
        invoice_count = target.count() if invoice_count is None else invoice_count
        num_partitions = tasks_for(
            target.sparkSession, invoice_count + change_count, ROWS_PER_TASK
        )
        target, changed_ids = (
            df.repartition(num_partitions, "invoice_id") for df in (target, changed_ids)
        )
    # Avoid an anti join: Spark would push it below the repartition and shuffle the invoices twice.
    flagged = target.join(
        changed_ids.withColumn("is_changed", lit(True)), "invoice_id", "left"
    )
    unchanged = flagged.filter(col("is_changed").isNull()).drop("is_changed")
    return unchanged.unionByName(
        latest.filter(~col("is_deleted")).select(*INVOICE_COLUMNS)
    )


def build_invoice_history(messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per invoice version, with its validity interval in commit time."""
    is_version = col("op") != DELETE
    running_aggregates = {
        "versions_before": count_before(is_version),
        "next": min_after(struct("lsn", "committed_at", "op")),
    }
    changes = materialize(deduplicate_changes(messages), "changes")
    return (
        with_running_aggregates(changes, ["invoice_id"], ["lsn"], running_aggregates)
        .filter(is_version)
        .select(
            *INVOICE_COLUMNS,
            "lsn",
            (col("versions_before") + 1).cast("int").alias("version_number"),
            col("committed_at").alias("valid_from"),
            col("next.committed_at").alias("valid_to"),
            col("next.op").alias("ended_by"),
        )
    )


def build_change_audit(messages: DataFrame) -> DataFrame:
    """Return one row per update and changed field, taking the old value from the preceding change."""

    def format_value(name: str, value: Column) -> Column:
        return format_micros(value) if name == "issue_date" else value.cast("string")

    changes = materialize(deduplicate_changes(messages).drop("committed_at"), "changes")
    with_previous = with_running_aggregates(
        changes,
        ["invoice_id"],
        ["lsn"],
        {"old": max_before(struct("lsn", "op", *INVOICE_VALUES))},
    )
    updates = with_previous.filter((col("op") == UPDATE) & (col("old.op") != DELETE))
    fields = explode_variants(
        {
            "field_name": lit(name),
            "old_value": format_value(name, col("old")[name]),
            "new_value": format_value(name, col(name)),
        }
        for name in INVOICE_VALUES
    )
    return updates.select("invoice_id", "lsn", fields).filter(
        ~col("old_value").eqNullSafe(col("new_value"))
    )


def reconcile_replica(invoices: DataFrame, messages: DataFrame) -> DataFrame:
    """Compare a replica with each invoice's latest change and report the discrepancies."""
    replica = invoices.select("invoice_id", struct(*INVOICE_VALUES).alias("copy"))
    joined = latest_changes(extract_valid_changes(messages)).join(
        replica, "invoice_id", "left"
    )
    in_replica = col("copy").isNotNull()
    active_in_log = ~col("is_deleted")
    mismatches = concat_matching_names(
        {name: ~col(name).eqNullSafe(col("copy")[name]) for name in INVOICE_VALUES}
    )
    diff_columns = when(in_replica & active_in_log, mismatches)
    finding = (
        when(in_replica & ~active_in_log, "not_deleted")
        .when(active_in_log & ~in_replica, "missing")
        .when(diff_columns.isNotNull(), "differs")
    )
    findings = joined.select(
        "invoice_id",
        "lsn",
        finding.alias("finding"),
        diff_columns.alias("differing_columns"),
    )
    return findings.filter(col("finding").isNotNull())


def summarize_late_invoices(messages: DataFrame) -> DataFrame:
    """Summarize invoices inserted after their issue month ended, to identify months that need a backfill."""
    late_invoices = new_invoices(messages).filter(
        truncate_to_month("committed_at") > truncate_to_month("issue_date")
    )
    days_late = datediff(col("committed_at").cast(DATE), col("issue_date").cast(DATE))
    return late_invoices.groupBy(truncate_to_month("issue_date").alias(MONTH)).agg(
        count("*").alias("late_count"),
        amount_total().alias("late_amount"),
        F.max("committed_at").alias("last_committed_at"),
        F.max(days_late).alias("max_days_late"),
    )


def compute_capture_lag(messages: DataFrame) -> DataFrame:
    """Compute commit-to-topic lag percentiles and redelivery counts per commit date."""
    deliveries = (
        extract_valid_changes(messages)
        .filter(col("committed_at").isNotNull())
        .groupBy("invoice_id", "lsn", "committed_at")
        .agg(
            F.min("msg_timestamp").alias("first_sent"),
            (count("*") - 1).alias("repeats"),
        )
    )
    committed_millis = call_function("div", to_epoch_micros("committed_at"), lit(1000))
    lags = deliveries.select(
        "invoice_id",
        "lsn",
        "repeats",
        col("committed_at").cast(DATE).alias("committed_on"),
        (unix_millis("first_sent") - committed_millis).alias("lag_ms"),
    )
    return exact_percentiles(
        materialize(lags, "lags"),
        ["committed_on"],
        ["lag_ms", "invoice_id", "lsn"],
        {"median_lag_ms": 50, "p99_lag_ms": 99, "max_lag_ms": 100},
        count("*").alias("change_count"),
        F.sum("repeats").alias("redeliveries"),
    )

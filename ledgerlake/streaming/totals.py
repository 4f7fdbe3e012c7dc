"""Incrementally maintained streaming aggregates. Each batch stores only the rows it changed."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, lit, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructType

from ledgerlake.functions.dates import (
    date_literal,
    from_epoch_micros,
    period_start_micros,
)
from ledgerlake.functions.money import amount_total, total
from ledgerlake.operators.change_log import (
    CHANGE_COLUMNS,
    apply_changes,
    extract_valid_changes,
    latest_changes,
    new_invoices,
    deduplicate_changes,
)
from ledgerlake.operators.messages import DELETE, INSERT, UPDATE
from ledgerlake.operators.summary import (
    ROLE_TOTALS,
    SUMMARY_KEYS,
    keyed_monthly_summary,
    role_totals,
    explode_with_summary_keys,
)
from ledgerlake.schemas import (
    COUNT,
    FLAG,
    ID,
    INVOICE_COLUMNS,
    MONTH,
    SUMMARY,
    TIME,
    TOTAL,
    schema,
)
from ledgerlake.sources.keyed import KeyedTable
from ledgerlake.sources.monthly import SummaryTable
from ledgerlake.sources.sorted import KeySet, get_or_create_sorted_table
from ledgerlake.sources.tables import overwrite_directory
from ledgerlake.streaming.job import StreamJob, upsert_batch
from ledgerlake.streaming.replica import replica_table
from ledgerlake.workspace import ScratchTable

KEYED_SUMMARY = schema(SUMMARY, is_unknown_issuer=FLAG)
# A list of months, or None for all months.
Months = list[date] | None

_COUNT_COLUMN_OPS = {
    "created_count": INSERT,
    "updated_count": UPDATE,
    "deleted_count": DELETE,
}
_ACTIVITY_SCHEMA = schema(
    **dict.fromkeys(_COUNT_COLUMN_OPS, COUNT), created_amount=TOTAL
)
_ISSUER_HOURS_SCHEMA = schema(_ACTIVITY_SCHEMA, hour=LongType(), issuer_id=ID)
HOURLY_METRICS = schema(schema(hour_start=TIME), _ACTIVITY_SCHEMA, issuer_count=COUNT)


class _PublishedSummary(StreamJob):
    """Base class for keyed summaries published as the plain table ``root/summary`` for any engine to read."""

    def __init__(self, spark: SparkSession, root: str, columns: StructType):
        super().__init__(spark, root)
        key_columns = [MONTH, "business_id", "is_unknown_issuer"]
        self.table = KeyedTable(spark, f"{root}/state/summary", columns, key_columns)
        self.published = SummaryTable(spark, f"{root}/summary")

    def read(self) -> DataFrame:
        return self.table.read().select(*SUMMARY.names)

    def _publish(self, summary: DataFrame, months: Months) -> None:
        self.published.replace(summary.select(*SUMMARY.names), months)


class LiveSummary(_PublishedSummary):
    """Maintain the monthly summary from inserts only. Backdated invoices count toward their issue month."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, KEYED_SUMMARY)

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        stream_writer = keyed_monthly_summary(
            new_invoices(messages)
        ).writeStream.outputMode("update")
        return stream_writer.foreachBatch(self._update)

    def _update(self, updates: DataFrame, batch_id: int) -> None:
        observation = Observation()
        upsert_batch(
            self.table,
            updates.observe(observation, collect_set(MONTH).alias("months")),
            batch_id,
        )
        self._publish(self.table.read(), observation.get["months"])


def _signed_totals(invoices: DataFrame) -> DataFrame:
    """Aggregate totals and invoice side counts per summary key, weighting each invoice by ``sign``."""
    signed = invoices.withColumn(
        "amount_usd", col("amount_usd") * col("sign").cast("decimal(1,0)")
    )
    return (
        explode_with_summary_keys(signed)
        .groupBy(*SUMMARY_KEYS)
        .agg(*role_totals(), F.sum("sign").alias("sides"))
    )


class CorrectedSummary(_PublishedSummary):
    """Maintain the monthly summary of ``invoices`` as inserts, updates and deletes arrive.

    Change events have no before image, so the job stores the latest state of every changed invoice and looks up the
    rest in a sorted snapshot created on first start. Each row tracks its invoice count to distinguish a group with no
    invoices left from one that sums to zero.
    """

    def __init__(self, root: str, invoices: DataFrame):
        super().__init__(
            invoices.sparkSession, root, schema(KEYED_SUMMARY, sides=COUNT)
        )
        self._invoices = get_or_create_sorted_table(
            self._copied(invoices), "invoice_id", root=f"{root}/state/invoices"
        )
        self.changed = replica_table(self.spark, f"{root}/state/changes")
        self.table.start_from(
            _signed_totals(self._invoices.read().withColumn("sign", lit(1)))
        )
        if self.table.next_batch() == 0:
            self._publish(self.table.read(), None)

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        changes = extract_valid_changes(messages).select(*CHANGE_COLUMNS)
        return changes.writeStream.foreachBatch(self._staged(self._correct))

    def _copied(self, invoices: DataFrame) -> DataFrame:
        """Select the columns to store in the sorted snapshot."""
        return invoices.select(*INVOICE_COLUMNS)

    def _correct(self, changes: DataFrame, batch_id: int) -> None:
        changed_ids = KeySet(changes.select("invoice_id"))
        observation = Observation()
        upsert_batch(
            self.changed,
            latest_changes(changes).observe(observation, count("*").alias("ids")),
            batch_id,
        )
        prior_changes = self.changed.entries(before=batch_id, matching=changed_ids)
        # Both inputs contain only this batch's ids, and the first batch has no prior changes.
        id_count = observation.get["ids"]
        old_rows = apply_changes(
            self._invoices.read(changed_ids),
            prior_changes,
            invoice_count=id_count,
            change_count=id_count if batch_id else 0,
        )
        new_rows = self.changed.read(before=batch_id + 1, matching=changed_ids).select(
            *INVOICE_COLUMNS
        )
        signed_rows = old_rows.withColumn("sign", lit(-1)).unionByName(
            new_rows.withColumn("sign", lit(1))
        )

        with ScratchTable(
            _signed_totals(signed_rows), "differences", months=collect_set(MONTH)
        ) as deltas:
            months = deltas["months"]
            existing = self.table.read(
                before=batch_id, matching=KeySet(deltas.rows.select(*SUMMARY_KEYS))
            )
            combined = existing.filter(
                col(MONTH).isin(*map(date_literal, months))
            ).unionByName(deltas.rows)
            sums = [total(name).alias(name) for name in ROLE_TOTALS]
            corrected = combined.groupBy(*SUMMARY_KEYS).agg(
                *sums, F.sum("sides").alias("sides")
            )
            self.table.merge(
                corrected.withColumn("is_deleted", col("sides") == 0), batch_id
            )
        self._publish(self.table.read(), months)


class HourlyMetrics(StreamJob):
    """Track invoices created, updated and deleted, amount billed and distinct issuers per UTC commit hour.

    Streaming aggregations do not support distinct counts, and deduplicating by issuer would send all of a
    high-volume issuer's invoices to one task. Instead, the stream aggregates by hour and issuer, and each batch
    rolls up the affected hours. Late changes are accepted indefinitely.

    ``root/hours`` is a plain Parquet table. It has only one row per hour, so each batch overwrites it in full.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._by_issuer = KeyedTable(
            spark,
            f"{root}/state/issuer-hours",
            _ISSUER_HOURS_SCHEMA,
            ["hour", "issuer_id"],
        )
        self.table = KeyedTable(
            spark, f"{root}/state/hours", HOURLY_METRICS, ["hour_start"]
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        op = col("op")
        changes = deduplicate_changes(messages, _COUNT_COLUMN_OPS.values()).filter(
            col("committed_at").isNotNull()
        )
        # Parquet statistics allow skipping old files on a numeric column, but not on TIMESTAMP_NTZ.
        hour = period_start_micros("committed_at", timedelta(hours=1)).alias("hour")
        by_issuer = changes.groupBy(
            hour, when(op == INSERT, col("issuer_id")).alias("issuer_id")
        ).agg(
            *(
                count_if(op == op_code).alias(name)
                for name, op_code in _COUNT_COLUMN_OPS.items()
            ),
            amount_total(op == INSERT).alias("created_amount"),
        )
        return by_issuer.writeStream.outputMode("update").foreachBatch(
            self._staged(self._publish)
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _publish(self, updates: DataFrame, batch_id: int) -> None:
        self._by_issuer.merge(updates, batch_id)
        affected_rows = self._by_issuer.read(matching=KeySet(updates.select("hour")))
        metrics = affected_rows.groupBy(
            from_epoch_micros(col("hour")).alias("hour_start")
        ).agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMN_OPS),
            total("created_amount").alias("created_amount"),
            count("issuer_id").alias("issuer_count"),
        )
        self.table.merge(metrics, batch_id)
        overwrite_directory(self.read(), f"{self.root}/hours")

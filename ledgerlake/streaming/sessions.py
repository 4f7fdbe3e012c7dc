"""Sessionize each issuer's new invoices into billing sessions separated by an inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when
from pyspark.sql.streaming import DataStreamWriter

from ledgerlake.functions.dates import (
    interval_literal,
    timedelta_to_micros,
    period_start_micros,
    to_epoch_micros,
)
from ledgerlake.functions.money import amount_total, total
from ledgerlake.operators.change_log import extract_timestamped_inserts
from ledgerlake.schemas import COUNT, ID, TIME, TOTAL, schema
from ledgerlake.sources.keyed import KeyedTable
from ledgerlake.sources.sorted import KeySet
from ledgerlake.streaming.job import StreamJob

SESSIONS = schema(
    issuer_id=ID,
    session_start=TIME,
    session_end=TIME,
    invoice_count=COUNT,
    total_amount=TOTAL,
)


class BillingSessions(StreamJob):
    """Maintain a table of sessions, including open ones. A late invoice may merge two sessions.

    Spark's ``session_window`` needs a watermark, does not emit open sessions and sorts all of an issuer's
    invoices in one task. This job instead pre-aggregates invoices into tumbling windows of length ``gap``,
    which can never span two sessions, and merges those windows with the stored sessions. The row count
    per issuer is then bounded by elapsed time, regardless of invoice volume.
    """

    def __init__(
        self, spark: SparkSession, root: str, gap: timedelta = timedelta(minutes=30)
    ):
        super().__init__(spark, root)
        self._pause = gap
        # A numeric end time as the leading key lets scans skip old sessions using Parquet statistics.
        self.table = KeyedTable(
            spark,
            f"{root}/sessions",
            schema(SESSIONS, ended=COUNT),
            ["ended", "issuer_id"],
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return extract_timestamped_inserts(messages).writeStream.foreachBatch(
            self._staged(self._extend)
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("ended")

    def _extend(self, invoices: DataFrame, batch_id: int) -> None:
        window_totals = invoices.groupBy(
            "issuer_id", period_start_micros("committed_at", self._pause)
        ).agg(
            F.min("committed_at").alias("session_start"),
            F.max("committed_at").alias("session_end"),
            count("*").alias("invoice_count"),
            amount_total().alias("total_amount"),
        )
        cutoff_micros = invoices.agg(
            F.min(to_epoch_micros("committed_at")) - timedelta_to_micros(self._pause)
        ).first()[0]
        issuer_sessions = self.table.read(
            before=batch_id, matching=KeySet(invoices.select("issuer_id"))
        )
        existing = issuer_sessions.filter(col("ended") >= cutoff_micros).drop("ended")
        partial_sessions = self._chain(
            window_totals.select(
                *SESSIONS.names, lit(True).alias("is_new")
            ).unionByName(existing.withColumn("is_new", lit(False)))
        )
        sessions = partial_sessions.groupBy(
            "issuer_id", col("chain_start").alias("session_start")
        ).agg(
            F.max("session_end").alias("session_end"),
            F.sum("invoice_count").alias("invoice_count"),
            total("total_amount").alias("total_amount"),
            bool_or("is_new").alias("is_new"),
        )
        upserts = sessions.filter("is_new").select(
            *SESSIONS.names, lit(False).alias("is_deleted")
        )
        superseded = existing.join(sessions, ["issuer_id", "session_end"], "left_anti")
        updates = upserts.union(superseded.select(*SESSIONS.names, lit(True)))
        self.table.merge(
            updates.withColumn("ended", to_epoch_micros("session_end")), batch_id
        )

    def _chain(self, partial_sessions: DataFrame) -> DataFrame:
        """Add ``chain_start``: the start of the merged session that each partial session belongs to."""
        issuer_window = Window.partitionBy("issuer_id").orderBy(
            "session_start", "is_new"
        )
        previous_end = F.max("session_end").over(
            issuer_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_within_gap = coalesce(
            col("session_start") <= previous_end + interval_literal(self._pause),
            lit(False),
        )
        with_starts = partial_sessions.withColumn(
            "chain_start", when(~is_within_gap, col("session_start"))
        )
        return with_starts.withColumn(
            "chain_start", F.max("chain_start").over(issuer_window)
        )

"""A replica of the invoice table, kept in sync with the change stream."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.streaming import DataStreamWriter

from ledgerlake.operators.change_log import latest_changes
from ledgerlake.operators.messages import CORRUPT_MESSAGES, decode_for_quarantine
from ledgerlake.schemas import ID, INVOICE_VALUES, INVOICES, MESSAGE_KEYS, schema
from ledgerlake.sources.appended import AppendOnlyTable
from ledgerlake.sources.keyed import KeyedTable
from ledgerlake.sources.sorted import KeySet
from ledgerlake.streaming.job import StreamJob

REPLICA = schema(INVOICES, lsn=ID)


def replica_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return a table keyed by invoice id that keeps the change with the highest LSN."""
    return KeyedTable(spark, root, REPLICA, ["invoice_id"], version="lsn")


def lookup_in_replica(
    spark: SparkSession, root: str, invoice_ids: Iterable[int] | DataFrame
) -> DataFrame:
    """Look up ids, or a DataFrame's ``invoice_id`` column, in the ``ReplicaMerge`` replica under ``root``.

    Returns one row per distinct id as of the latest merged batch: an ``is_found`` flag, the invoice's values if found,
    and the ``lsn`` of its latest change. Only files and pages that may contain the ids are read.
    """
    if not isinstance(invoice_ids, DataFrame):
        id_array = lit(list(invoice_ids)).cast("array<long>")
        invoice_ids = spark.range(1, numPartitions=1).select(
            explode(id_array).alias("invoice_id")
        )
    lookup_ids = invoice_ids.select("invoice_id").dropna().distinct()
    entries = replica_table(spark, f"{root}/state/invoices").entries(
        matching=KeySet(lookup_ids)
    )
    is_found = col("is_deleted").eqNullSafe(False).alias("is_found")
    return lookup_ids.join(entries, "invoice_id", "left").select(
        "invoice_id", is_found, *INVOICE_VALUES, "lsn"
    )


class ReplicaMerge(StreamJob):
    """Merge inserts, updates and deletes into a copy of ``invoices``; quarantine corrupt messages.

    The stream is stateless: the table stores each invoice's LSN, including for deleted invoices,
    so the merge ignores stale or redelivered messages.
    """

    def __init__(self, root: str, invoices: DataFrame):
        super().__init__(invoices.sparkSession, root)
        self.table = replica_table(self.spark, f"{root}/state/invoices")
        self.quarantine = AppendOnlyTable(
            self.spark, f"{root}/quarantine", CORRUPT_MESSAGES, MESSAGE_KEYS
        )
        self.table.start_from(invoices.withColumn("lsn", lit(None).cast(ID)))

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return decode_for_quarantine(messages).writeStream.foreachBatch(
            self._staged(self._merge)
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _merge(self, decoded: DataFrame, batch_id: int) -> None:
        self.quarantine.append(decoded.filter("is_corrupt"), batch_id)
        self.table.merge(latest_changes(decoded.filter(~col("is_corrupt"))), batch_id)

"""Notification outbox for the parties to each invoice change. Delivery is handled downstream."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from ledgerlake.operators.as_of import aggregate_as_of
from ledgerlake.operators.change_log import deduplicate_changes
from ledgerlake.operators.joins import join_on_id
from ledgerlake.operators.messages import DELETE, INSERT, UPDATE
from ledgerlake.operators.parties import explode_non_null_parties, role
from ledgerlake.operators.running import max_before
from ledgerlake.schemas import AMOUNT, ID, TEXT, schema
from ledgerlake.sources.appended import AppendOnlyTable
from ledgerlake.sources.keyed import KeyedTable
from ledgerlake.sources.sorted import KeySet, get_or_create_sorted_table
from ledgerlake.streaming.job import StreamJob
from ledgerlake.workspace import ScratchTable

NOTIFICATIONS = schema(
    invoice_id=ID,
    lsn=ID,
    role=TEXT,
    status=TEXT,
    customer_id=ID,
    customer_name=TEXT,
    amount_usd=AMOUNT,
)

_DETAIL_COLUMNS = ("issuer_id", "receiver_id", "amount_usd")
_CHANGE_KEYS = ["invoice_id", "lsn"]
_CHANGE_LOG_SCHEMA = schema(
    invoice_id=ID, lsn=ID, op=TEXT, issuer_id=ID, receiver_id=ID, amount_usd=AMOUNT
)


def _resolve_deletes(history: DataFrame) -> DataFrame:
    """Enrich deletes with details from the preceding version, keeping those where either row has ``is_new`` set."""
    is_delete = col("op").eqNullSafe(DELETE)
    deletes = history.filter(is_delete).select(*_CHANGE_KEYS, "op", "is_new")
    versions = history.filter(~is_delete).select(
        *_CHANGE_KEYS, struct("lsn", "is_new", *_DETAIL_COLUMNS).alias("version")
    )
    enriched = aggregate_as_of(
        deletes, versions, ["invoice_id"], "lsn", {"last": max_before(col("version"))}
    )
    affected = enriched.filter(col("is_new") | col("last.is_new"))
    return affected.select(
        *deletes.columns, *(f"last.{name}" for name in _DETAIL_COLUMNS)
    )


def _to_notifications(changes: DataFrame) -> DataFrame:
    op = col("op")
    status = (
        when(op == INSERT, "created").when(op == UPDATE, "updated").otherwise("deleted")
    )
    return explode_non_null_parties(changes).select(
        *_CHANGE_KEYS,
        role(),
        status.alias("status"),
        col("business_id").alias("customer_id"),
        "amount_usd",
    )


class NotificationOutbox(StreamJob):
    """Append one notification per party for each insert, update or delete.

    A delete event only identifies the invoice. Its parties and amount come from the preceding version, falling back to
    ``invoices``. If that version arrives after the delete, as it can when archived files are read out of order, the
    delete's notifications are replaced. For an ordered topic, the outbox is strictly append-only.
    """

    def __init__(self, root: str, invoices: DataFrame, customers: DataFrame):
        super().__init__(invoices.sparkSession, root)
        details = invoices.select("invoice_id", *_DETAIL_COLUMNS)
        self._invoices = get_or_create_sorted_table(
            details, "invoice_id", root=f"{root}/state/invoices"
        )
        self._customers = get_or_create_sorted_table(customers, "customer_id")
        self._log = KeyedTable(
            self.spark, f"{root}/state/changes", _CHANGE_LOG_SCHEMA, _CHANGE_KEYS
        )
        self.table = AppendOnlyTable(
            self.spark, f"{root}/outbox", NOTIFICATIONS, [*_CHANGE_KEYS, "role"]
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return (
            deduplicate_changes(messages)
            .select(*_CHANGE_LOG_SCHEMA.names)
            .writeStream.foreachBatch(self._staged(self._notify))
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _notify(self, changes: DataFrame, batch_id: int) -> None:
        op = col("op")
        new_changes = changes.withColumn("is_new", lit(True))
        self._log.merge(changes, batch_id)
        prior_changes = self._log.read(
            before=batch_id, matching=KeySet(changes.select("invoice_id"))
        )
        all_changes = new_changes.unionByName(
            prior_changes.withColumn("is_new", lit(False))
        )
        deleted_ids = KeySet(all_changes.filter(op == DELETE).select("invoice_id"))
        # Rows from the initial snapshot get a null LSN, which sorts before every change.
        history = deleted_ids.select(all_changes).unionByName(
            self._invoices.read(deleted_ids), allowMissingColumns=True
        )
        with (
            ScratchTable(history, "history") as staged_history,
            ScratchTable(
                _resolve_deletes(staged_history.rows),
                "deletes",
                amended=count_if(~col("is_new")),
            ) as deletes,
        ):
            if deletes["amended"]:
                self.table.retract(deletes.rows.select(*_CHANGE_KEYS), before=batch_id)
            notifications = _to_notifications(
                new_changes.filter(op.isin(INSERT, UPDATE)).unionByName(deletes.rows)
            )
            customers = self._customers.read(
                KeySet(notifications.select("customer_id"))
            )
            self.table.append(
                join_on_id(notifications, customers, "customer_id"), batch_id
            )

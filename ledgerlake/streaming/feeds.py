"""Jobs that append one row per newly created invoice: the typed feed and risk scores."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, min_by, struct
from pyspark.sql.streaming import DataStreamWriter

from ledgerlake.models.fraud import FraudModel, HistorySnapshot
from ledgerlake.operators.change_log import new_invoices, deduplicate_changes
from ledgerlake.operators.enrichment import with_party_attributes
from ledgerlake.operators.messages import INSERT, SNAPSHOT
from ledgerlake.operators.parties import explode_non_null_parties
from ledgerlake.operators.risk import (
    RiskModel,
    amount_over_mean,
    issuer_history,
    score_invoices,
)
from ledgerlake.schemas import ID, INVOICE_COLUMNS, MESSAGES, TEXT, schema
from ledgerlake.sources.appended import AppendOnlyTable
from ledgerlake.sources.keyed import KeyedTable
from ledgerlake.sources.sorted import KeySet, get_or_create_sorted_table
from ledgerlake.sources.tables import empty_dataframe
from ledgerlake.streaming.job import StreamJob
from ledgerlake.workspace import ScratchTable

SCORE_COLUMNS = ("invoice_id", "issuer_id", "amount_usd", "history_count", "risk_score")


class NewInvoiceJob(StreamJob):
    """Apply ``transform`` to each new invoice exactly once and append the result to a table."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        transform: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, root)
        self._transform = transform
        output_schema = transform(new_invoices(empty_dataframe(spark, MESSAGES))).schema
        self.table = AppendOnlyTable(
            spark, f"{root}/rows", output_schema, ["invoice_id"]
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return new_invoices(messages).writeStream.foreachBatch(
            self._staged(self._append)
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _append(self, invoices: DataFrame, batch_id: int) -> None:
        self.table.append(self._transform(invoices), batch_id)


class AnyInvoiceJob(NewInvoiceJob):
    """Like ``NewInvoiceJob``, but include snapshot events. Keeps one row per invoice, with inserts taking precedence.

    An insert that arrives after a snapshot event for the same invoice replaces that row.
    """

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return deduplicate_changes(
            messages, [INSERT, SNAPSHOT]
        ).writeStream.foreachBatch(self._staged(self._choose))

    def _choose(self, changes: DataFrame, batch_id: int) -> None:
        state_table = KeyedTable(
            self.spark,
            f"{self.root}/state",
            schema(invoice_id=ID, op=TEXT, lsn=ID),
            ["invoice_id"],
        )
        precedence = struct((col("op") != INSERT).alias("is_snapshot"), "lsn")
        deduplicated_df = (
            changes.groupBy("invoice_id")
            .agg(min_by(struct("*"), precedence).alias("best"))
            .select("best.*")
        )
        existing_df = state_table.read(
            before=batch_id, matching=KeySet(changes.select("invoice_id"))
        )
        joined_df = deduplicated_df.join(
            existing_df.select("invoice_id", precedence.alias("known")),
            "invoice_id",
            "left",
        )
        updates = joined_df.filter(col("known").isNull() | (precedence < col("known")))
        with ScratchTable(updates, "chosen", replacing=count("known")) as staged:
            state_table.merge(staged.rows, batch_id)
            if staged["replacing"]:
                self.table.retract(staged.rows.select("invoice_id"), before=batch_id)
            self._append(staged.rows.drop("known"), batch_id)


def create_invoice_feed_job(
    root: str, customers: DataFrame, include_snapshot: bool = False
) -> NewInvoiceJob:
    """Create a job that delivers new invoices, typed and enriched with party names, to downstream consumers."""
    customer_lookup = get_or_create_sorted_table(customers, "customer_id")

    def add_party_names(invoices: DataFrame) -> DataFrame:
        parties = customer_lookup.read(
            KeySet(
                explode_non_null_parties(invoices)
                .select("business_id")
                .toDF("customer_id")
            )
        )
        return with_party_attributes(
            invoices.select(*INVOICE_COLUMNS, "committed_at"), parties
        )

    return (AnyInvoiceJob if include_snapshot else NewInvoiceJob)(
        customers.sparkSession, root, add_party_names
    )


def create_risk_scoring_job(
    root: str,
    past_invoices: DataFrame,
    model: RiskModel = amount_over_mean,
    columns: Sequence[str] = SCORE_COLUMNS,
) -> NewInvoiceJob:
    """Create a job that scores new invoices for risk and writes ``columns``. Issuer history is computed at startup."""
    history = get_or_create_sorted_table(issuer_history(past_invoices), "issuer_id")

    def score(invoices: DataFrame) -> DataFrame:
        return score_invoices(
            invoices, history.read(KeySet(invoices.select("issuer_id"))), model
        ).select(*columns)

    return NewInvoiceJob(past_invoices.sparkSession, root, score)


def create_fraud_scoring_job(
    root: str, past_invoices: DataFrame, model_root: str
) -> NewInvoiceJob:
    """Create a job that scores new invoices with the fraud model saved under ``model_root``."""
    spark = past_invoices.sparkSession
    model = FraudModel.load(spark, model_root)
    history = HistorySnapshot(past_invoices)

    def score(invoices: DataFrame) -> DataFrame:
        return model.score(history.attach(invoices)).select(
            "invoice_id", "amount_usd", "fraud_probability"
        )

    return NewInvoiceJob(spark, root, score)

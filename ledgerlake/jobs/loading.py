"""Load raw rows into target tables, and quarantine invalid rows with their rejection reasons.

Loaded and quarantined rows keep their source ``row_id``. Each run processes only rows that are in
neither table, so it is safe to rerun after an interruption or after new input rows arrive.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, max_by, struct, when

from ledgerlake.functions.money import amount_total, coalesce_zero
from ledgerlake.functions.text_forms import is_missing
from ledgerlake.operators.integrity import (
    assign_ids,
    validate_customers,
    validate_invoices,
)
from ledgerlake.operators.joins import join_on_id
from ledgerlake.schemas import (
    CUSTOMERS,
    ID,
    INVOICES,
    RAW_CUSTOMERS,
    RAW_INVOICES,
    TEXT,
    schema,
)
from ledgerlake.sources.batches import BatchTable
from ledgerlake.sources.keyed import KeyedTable
from ledgerlake.workspace import ScratchTable, materialize

LOADED_CUSTOMERS = schema(CUSTOMERS, row_id=ID)
LOADED_INVOICES = schema(INVOICES, row_id=ID)
CORRECTED_INVOICES = schema(INVOICES, source_row_id=ID)
BATCHED_INVOICES = schema(INVOICES[1:], row_id=ID, batch_id=ID)
REJECTED_CUSTOMERS = schema(RAW_CUSTOMERS, reasons=TEXT)
REJECTED_INVOICES = schema(RAW_INVOICES, reasons=TEXT)


def _filter_new_rows(df: DataFrame, *tables: BatchTable) -> DataFrame:
    for table in tables:
        df = df.join(table.read(), "row_id", "left_anti")
    return df


def _filter_valid(validated: DataFrame) -> DataFrame:
    return validated.filter(col("reasons").isNull())


def _filter_rejected(validated: DataFrame) -> DataFrame:
    return validated.filter(col("reasons").isNotNull())


def _select_raw_columns(validated: DataFrame) -> DataFrame:
    return validated.select("row_id", "batch_id", "submitted.*", "reasons")


def _validate_raw_invoices(
    raw: DataFrame, customers: DataFrame, load_time: str | datetime
) -> DataFrame:
    validated = validate_invoices(raw, customers, load_time)
    raw_if_rejected = when(col("reasons").isNotNull(), col("submitted"))
    return materialize(validated.withColumn("submitted", raw_if_rejected), "checked")


def load_customers(raw: DataFrame, table: BatchTable, quarantine: BatchTable) -> None:
    """Append valid customers to a ``LOADED_CUSTOMERS`` table, assigning new ids in submission order."""
    validated = validate_customers(_filter_new_rows(raw, table, quarantine))
    quarantine.commit(_filter_rejected(validated))
    table.commit(
        assign_ids(_filter_valid(validated), table.read(), "customer_id", "row_id")
    )


def load_invoices(
    raw: DataFrame,
    customers: DataFrame,
    table: BatchTable,
    quarantine: BatchTable,
    load_time: str | datetime,
) -> None:
    """Append valid rows without an invoice id to a ``LOADED_INVOICES`` table, assigning ids in submission order."""
    new_rows = _filter_new_rows(
        raw.filter(is_missing(col("invoice_id"))), table, quarantine
    )
    validated = _validate_raw_invoices(new_rows, customers, load_time)
    quarantine.commit(_select_raw_columns(_filter_rejected(validated)))
    table.commit(
        assign_ids(_filter_valid(validated), table.read(), "invoice_id", "row_id")
    )


def load_batches(
    raw: DataFrame,
    customers: DataFrame,
    table: BatchTable,
    quarantine: BatchTable,
    load_time: str | datetime,
    *,
    stop_at_failure: bool = False,
) -> DataFrame:
    """Load each batch of rows without an invoice id atomically, skipping any batch with an invalid row.

    All batches are validated in one pass. With ``stop_at_failure``, batches after the first failure are
    also skipped. Returns one status row per batch.

    A committed batch is closed. Its late-arriving rows go to ``quarantine`` and are excluded from the counts.
    """
    inserts = raw.filter(is_missing(col("invoice_id")))
    if table.batches():
        closed_batches = table.read().select("batch_id").distinct()
        late_rows = join_on_id(
            _filter_new_rows(inserts, table, quarantine),
            closed_batches,
            "batch_id",
            "left_semi",
        )
        quarantine.commit(late_rows.withColumn("reasons", lit("batch_closed")))
    validated = _validate_raw_invoices(
        _filter_new_rows(inserts, quarantine), customers, load_time
    )
    is_invalid_row = col("reasons").isNotNull()
    is_valid_batch = col("bad_rows") == 0
    batch_stats = validated.groupBy("batch_id").agg(
        count("*").alias("row_count"),
        count_if(is_invalid_row).alias("bad_rows"),
        F.min(when(is_invalid_row, col("row_id"))).alias("first_bad_row"),
    )
    batches = ScratchTable(
        batch_stats,
        "batches",
        first_failed=F.min(when(~is_valid_batch, col("batch_id"))),
    )
    should_stop = stop_at_failure and batches["first_failed"] is not None
    is_before_cutoff = (
        col("batch_id") < batches["first_failed"] if should_stop else lit(True)
    )
    accepted = batches.rows.filter(is_valid_batch & is_before_cutoff)

    table.commit(
        _filter_new_rows(
            join_on_id(validated, accepted, "batch_id", "left_semi"), table
        )
    )
    stored_totals = (
        table.read().groupBy("batch_id").agg(amount_total().alias("stored_amount"))
    )
    status_cols = col("stored_amount").isNotNull().alias("is_committed"), coalesce_zero(
        "stored_amount"
    ).alias("stored_amount")
    return batches.rows.join(stored_totals, "batch_id", "left").select(
        *batches.rows.columns, *status_cols
    )


def upsert_corrections(
    raw: DataFrame,
    customers: DataFrame,
    table: KeyedTable,
    quarantine: BatchTable,
    load_time: str | datetime,
) -> None:
    """Upsert raw rows that have an invoice id, keeping the latest valid row per id.

    ``table`` has the ``CORRECTED_INVOICES`` schema, with ``source_row_id`` as its version column. Only the
    corrected invoices are written.
    """
    validated = _validate_raw_invoices(
        raw.filter(~is_missing(col("invoice_id"))), customers, load_time
    )
    quarantine.commit(
        _filter_new_rows(_select_raw_columns(_filter_rejected(validated)), quarantine)
    )
    latest_row = max_by(
        struct(*INVOICES[1:].names, col("row_id").alias("source_row_id")), "row_id"
    )
    table.merge(
        _filter_valid(validated)
        .groupBy("invoice_id")
        .agg(latest_row.alias("last"))
        .select("invoice_id", "last.*")
    )

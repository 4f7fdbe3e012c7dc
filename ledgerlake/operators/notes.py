"""Join invoices with free-text customer support notes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, regexp_extract_all

from ledgerlake.operators.any_source import join_source

# Matches "INV-4845" in any ASCII case, but not inside a longer code such as "XINV-8" or "INV-8B".
INVOICE_MENTION = r"(?i)(?<![a-z0-9])inv-([0-9]{1,18})(?![a-z0-9])"
DISPUTE_MENTION = r"(?i)dispute"
REFUND_MENTION = r"(?i)refund"


def invoices_with_notes(invoices: DataFrame, notes: DataFrame) -> DataFrame:
    """Return each invoice with the count, dispute count and latest timestamp of the notes that mention it."""
    mentioned_ids = regexp_extract_all("body", lit(INVOICE_MENTION), 1).cast(
        "array<bigint>"
    )
    counts = {"note_count": count("*"), "dispute_notes": count_if("is_dispute")}
    return join_source(
        invoices.select("invoice_id", "issuer_id", "amount_usd"),
        notes.withColumn("is_dispute", col("body").rlike(DISPUTE_MENTION)),
        mentioned_ids,
        "invoice_id",
        {**counts, "last_note_at": F.max("written_at")},
        defaults=dict.fromkeys(counts, 0),
        unique=True,
    )


def with_receiver_notes(invoices: DataFrame, notes: DataFrame) -> DataFrame:
    """Add the number of notes written by each invoice's receiver, and the number that mention a refund."""
    counts = {
        "receiver_notes": count("*"),
        "receiver_refund_notes": count_if(col("body").rlike(REFUND_MENTION)),
    }
    return join_source(
        invoices,
        notes,
        col("customer_id"),
        "receiver_id",
        counts,
        defaults=dict.fromkeys(counts, 0),
    )

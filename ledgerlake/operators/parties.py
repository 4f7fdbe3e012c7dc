"""Explode and filter invoices by party. A business, or party, is a customer acting as issuer or receiver."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from ledgerlake.functions.rows import explode_variants

ROLES = ("issuer", "receiver")


def explode_by_role(invoices: DataFrame) -> DataFrame:
    """Explode each invoice into one row per role, adding ``is_issuer``, ``business_id`` and ``counterparty_id``.

    Grouping the result replaces two scans, two aggregations and a full outer join.
    """
    issuer = col("issuer_id")
    receiver = col("receiver_id")
    role_variants = [
        {"is_issuer": lit(True), "business_id": issuer, "counterparty_id": receiver},
        {"is_issuer": lit(False), "business_id": receiver, "counterparty_id": issuer},
    ]
    return invoices.select("*", explode_variants(role_variants))


def explode_non_null_parties(invoices: DataFrame) -> DataFrame:
    """Apply ``explode_by_role`` and drop rows with a null ``business_id``."""
    return explode_by_role(invoices).filter(col("business_id").isNotNull())


def role() -> Column:
    """Return the ``role`` column (issuer or receiver) for rows from ``explode_by_role``."""
    return when(col("is_issuer"), "issuer").otherwise("receiver").alias("role")


def filter_distinct_parties(invoices: DataFrame) -> DataFrame:
    """Return invoices with two distinct, non-null parties."""
    return invoices.filter(col("issuer_id") != col("receiver_id"))


def trades(invoices: DataFrame) -> DataFrame:
    """Return invoices with a positive amount and two distinct, non-null parties."""
    return filter_distinct_parties(invoices).filter(col("amount_usd") > 0)

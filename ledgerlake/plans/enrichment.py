"""Plans that enrich invoices with customer master data, payments, portal activity and support notes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import enrichment, names, notes, payments, portal
from ledgerlake.sources.tables import read_table, read_tables


def enrich_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add both parties' names, industries and countries to every invoice."""
    return enrichment.enrich_invoices(
        *read_tables(spark, data_dir, "invoices", "customers", "business_profiles")
    )


def profile_at_issue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each party's credit rating as of the invoice's issue date."""
    return enrichment.profile_at_issue(
        *read_tables(spark, data_dir, "invoices", "business_profiles")
    )


def industry_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate invoices by month, country and industry, with rollup subtotals."""
    return enrichment.industry_rollup(
        *read_tables(spark, data_dir, "invoices", "business_profiles")
    )


def business_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine profile, invoice, payment and support note data into one row per customer."""
    table_names = (
        "customers",
        "invoices",
        "business_profiles",
        "payments",
        "support_notes",
    )
    return enrichment.business_overview(*read_tables(spark, data_dir, *table_names))


def join_json_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each business's monthly totals with activity counts from the portal's JSON log."""
    return portal.totals_with_activity(
        *read_tables(spark, data_dir, "invoices", "portal_activity")
    )


def join_text_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each invoice with aggregates of the support notes that reference it."""
    return notes.invoices_with_notes(
        *read_tables(spark, data_dir, "invoices", "support_notes")
    )


def join_caller_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each invoice with the log entries that reference it and its receiver's notes, using a generic join."""
    invoices, activity, support_notes = read_tables(
        spark, data_dir, "invoices", "portal_activity", "support_notes"
    )
    with_mentions = portal.with_portal_mentions(
        invoices.select("invoice_id", "receiver_id", "amount_usd"), activity
    )
    return notes.with_receiver_notes(with_mentions, support_notes)


def payment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the paid and outstanding amounts for each invoice."""
    return payments.payment_status(
        *read_tables(spark, data_dir, "invoices", "payments")
    )


def receivables_aging(
    spark: SparkSession, data_dir: str, as_of: str | date = "2024-01-31"
) -> DataFrame:
    """Compute each issuer's outstanding receivables on the ``as_of`` date, by aging bucket."""
    return payments.receivables_aging(
        *read_tables(spark, data_dir, "invoices", "payments"), as_of
    )


def payment_habits(
    spark: SparkSession, data_dir: str, term_days: int = 30
) -> DataFrame:
    """Summarize how reliably and how quickly each business settles the invoices it receives."""
    return payments.payment_habits(
        *read_tables(spark, data_dir, "invoices", "payments"), term_days
    )


def match_unreferenced_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a candidate invoice for each payment that has no invoice ID."""
    return payments.match_unreferenced_payments(
        *read_tables(spark, data_dir, "payments", "invoices")
    )


def similar_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate customers by fuzzy name matching."""
    return names.similar_customer_names(read_table(spark, data_dir, "customers"))

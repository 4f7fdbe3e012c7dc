"""Resolve and analyze invoice point lookups in bulk."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from ledgerlake.functions.dates import interval_literal
from ledgerlake.operators.joins import join_on_id, prune_lookup
from ledgerlake.operators.running import max_before, with_running_aggregates
from ledgerlake.schemas import DATE, INVOICE_COLUMNS, INVOICE_VALUES

CACHE_TTLS = {
    "minute": timedelta(minutes=1),
    "hour": timedelta(hours=1),
    "day": timedelta(days=1),
}


def resolve_lookups(lookups: DataFrame, invoices: DataFrame) -> DataFrame:
    """Left-join each lookup request to its invoice and add an ``is_found`` flag.

    For a small set of requests, the invoices are scanned but not shuffled.
    """
    requested = prune_lookup(
        invoices.select(*INVOICE_COLUMNS), lookups.select("invoice_id")
    )
    is_found = col("issue_date").isNotNull().alias("is_found")
    return join_on_id(lookups, requested, "invoice_id").select(
        "lookup_id", "invoice_id", is_found, *INVOICE_VALUES
    )


def count_repeated_lookups(lookups: DataFrame) -> DataFrame:
    """Count daily requests with a non-null invoice id, and repeat requests within each cache TTL.

    The repeats are the requests that would be cache hits if the TTL were reset on every access.
    """
    requests = lookups.filter(col("invoice_id").isNotNull())
    requested_at = col("requested_at")
    with_previous = with_running_aggregates(
        requests,
        ["invoice_id"],
        ["requested_at", "lookup_id"],
        {"previous": max_before(requested_at)},
    )
    repeat_counts = [
        count_if(requested_at - col("previous") <= interval_literal(ttl)).alias(
            f"repeats_within_{name}"
        )
        for name, ttl in CACHE_TTLS.items()
    ]
    return with_previous.groupBy(requested_at.cast(DATE).alias("requested_on")).agg(
        count("*").alias("request_count"), *repeat_counts
    )

"""Join invoices with the customer portal's JSON activity log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    row_number,
    schema_of_variant,
    size,
    struct,
    transform,
    when,
)

from ledgerlake.functions.dates import truncate_to_month
from ledgerlake.functions.documents import with_parsed_json
from ledgerlake.operators.any_source import join_source
from ledgerlake.operators.joins import join_on_id
from ledgerlake.operators.parties import (
    filter_distinct_parties,
    explode_non_null_parties,
)
from ledgerlake.operators.summary import role_totals
from ledgerlake.schemas import MONTH
from ledgerlake.workspace import materialize

_LOG_ENTRY_SCHEMA = (
    "type string, actor struct<customer_id long>, device struct<id string>"
)


def portal_entries(activity: DataFrame) -> DataFrame:
    """Parse entries that have a business id into typed columns, keeping duplicates. Supports batch and streaming."""
    entries = with_parsed_json(
        activity, "entry", col("body"), _LOG_ENTRY_SCHEMA
    ).select(
        "activity_id",
        "logged_at",
        "entry.type",
        col("entry.actor.customer_id").alias("business_id"),
        col("entry.device.id").alias("device_id"),
    )
    return entries.filter(col("business_id").isNotNull())


def totals_with_activity(invoices: DataFrame, activity: DataFrame) -> DataFrame:
    """Join each business's monthly invoice totals with its portal activity counts for that month."""
    monthly_groups = explode_non_null_parties(invoices).groupBy(
        "business_id", truncate_to_month("issue_date").alias(MONTH)
    )
    counts = {
        "activity_count": count("*"),
        "failed_logins": count_if(col("type") == "login_failed"),
        "disputes": count_if(col("type") == "dispute_opened"),
        "device_count": count_distinct("device_id"),
    }
    return join_source(
        monthly_groups.agg(*role_totals()),
        portal_entries(activity).distinct(),
        struct("business_id", truncate_to_month("logged_at")),
        ["business_id", MONTH],
        counts,
        defaults=dict.fromkeys(counts, 0),
        unique=True,
    )


def with_portal_mentions(invoices: DataFrame, activity: DataFrame) -> DataFrame:
    """Add the number of log entries that list each invoice in ``invoice_ids``, and when it was last viewed."""
    parsed = with_parsed_json(
        activity, "entry", col("body"), "type string, invoice_ids array<variant>"
    )
    integers = F.filter(
        "entry.invoice_ids", lambda item: schema_of_variant(item) == "BIGINT"
    )
    ids = transform(integers, lambda item: item.cast("long"))
    entries = parsed.select(
        "activity_id", "logged_at", "entry.type", ids.alias("ids")
    ).distinct()
    viewed_at = when(col("type") == "invoice_viewed", col("logged_at"))
    features = {"portal_entries": count("*"), "last_viewed_at": F.max(viewed_at)}
    return join_source(
        invoices,
        entries,
        col("ids"),
        "invoice_id",
        features,
        defaults={"portal_entries": 0},
        unique=True,
    )


def shared_device_invoices(
    invoices: DataFrame, activity: DataFrame, max_users: int = 10
) -> DataFrame:
    """Return invoices whose issuer and receiver have used the same device, a sign of self-dealing.

    Devices used by more than ``max_users`` businesses are treated as public and ignored.
    """
    usage = (
        portal_entries(activity)
        .filter(col("device_id").isNotNull())
        .select("device_id", "business_id")
    )
    # Keeping max_users + 1 users is enough to detect a public device. Spark applies this limit before the
    # shuffle, so a public device's remaining users are never collected in a single task.
    user_rank = row_number().over(
        Window.partitionBy("device_id").orderBy("business_id")
    )
    private_devices = (
        usage.distinct()
        .withColumn("nth_user", user_rank)
        .filter(col("nth_user") <= max_users + 1)
        .groupBy("device_id")
        .agg(collect_list("business_id").alias("users"))
        .filter(size("users").between(2, max_users))
    )
    shared_pairs = (
        private_devices.withColumn("issuer_id", explode("users"))
        .withColumn("receiver_id", explode(array_remove("users", col("issuer_id"))))
        .groupBy("issuer_id", "receiver_id")
        .agg(
            count("*").alias("shared_devices"), F.min("device_id").alias("first_device")
        )
    )
    candidates = filter_distinct_parties(invoices).select(
        "invoice_id", "issuer_id", "receiver_id", "amount_usd"
    )
    return join_on_id(
        candidates,
        materialize(shared_pairs, "device-sharers"),
        ["issuer_id", "receiver_id"],
        "inner",
    )

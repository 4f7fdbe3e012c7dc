"""Per-business reports that depend only on the invoice table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lag,
    lead,
    least,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
    when,
)

from ledgerlake.functions.dates import truncate_to_month
from ledgerlake.functions.money import amount_total, total
from ledgerlake.functions.rows import explode_variants
from ledgerlake.operators.parties import (
    explode_non_null_parties,
    explode_by_role,
    role,
    trades,
)
from ledgerlake.operators.running import (
    count_before,
    with_running_aggregates,
    sum_before,
)
from ledgerlake.schemas import MONTH, TOTAL


def top_businesses(invoices: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's top issuers and receivers by total amount, breaking ties by lowest id.

    Spark applies the rank limit before shuffling by month, so each task emits only its
    local top N rows.
    """
    totals = (
        explode_non_null_parties(invoices)
        .groupBy(
            truncate_to_month("issue_date").alias(MONTH), "is_issuer", "business_id"
        )
        .agg(amount_total().alias("total_amount"), count("*").alias("invoice_count"))
    )
    rank_window = Window.partitionBy(MONTH, "is_issuer").orderBy(
        desc("total_amount"), "business_id"
    )
    top_ranked = totals.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )
    return top_ranked.select(
        MONTH, role(), "place", "business_id", "total_amount", "invoice_count"
    )


def business_statement(invoices: DataFrame) -> DataFrame:
    """Return each business's invoices, numbered chronologically, with a running balance of issued minus received."""
    amount = col("amount_usd")
    lines = explode_non_null_parties(invoices).select(
        "invoice_id",
        role(),
        "business_id",
        "counterparty_id",
        "issue_date",
        when(col("is_issuer"), amount).otherwise(-amount).alias("signed_amount"),
    )
    running_aggregates = {
        "lines_before": count_before(),
        "balance_before": sum_before(col("signed_amount")),
    }
    return with_running_aggregates(
        lines, ["business_id"], ["issue_date", "invoice_id", "role"], running_aggregates
    ).select(
        *lines.drop("signed_amount").columns,
        (col("lines_before") + 1).alias("line_number"),
        "signed_amount",
        (col("balance_before") + col("signed_amount")).cast(TOTAL).alias("balance"),
    )


def counterparty_concentration(invoices: DataFrame) -> DataFrame:
    """Compute the top counterparty's share and the Herfindahl index (sum of squared shares) per business and role."""
    pair_totals = (
        trades(invoices)
        .groupBy("issuer_id", "receiver_id")
        .agg(amount_total().alias("amount"))
    )
    amount = col("amount").cast("double")
    total_amount = col("total_amount").cast("double")
    rank_key = struct(-col("amount"), "counterparty_id")
    per_business = (
        explode_by_role(pair_totals)
        .groupBy("business_id", "is_issuer")
        .agg(
            count("*").alias("counterparties"),
            total("amount").alias("total_amount"),
            min_by("counterparty_id", rank_key).alias("top_counterparty_id"),
            F.max(amount).alias("top_amount"),
            F.sum(amount * amount).alias("squares"),
        )
    )
    return per_business.select(
        "business_id",
        role(),
        "counterparties",
        "total_amount",
        "top_counterparty_id",
        (col("top_amount") / total_amount).alias("top_share"),
        least(col("squares") / (total_amount * total_amount), lit(1.0)).alias(
            "concentration"
        ),
    )


def business_activity_by_month(invoices: DataFrame) -> DataFrame:
    """Count active, new, retained, returning and lapsed businesses per month, including months with no invoices."""
    month = truncate_to_month("issue_date")
    active_months = (
        explode_non_null_parties(invoices)
        .select("business_id", month.alias(MONTH))
        .distinct()
    )
    # Each business has at most one row per month, which bounds the window partition size.
    business_window = Window.partitionBy("business_id").orderBy(MONTH)
    previous_active_month = lag(MONTH).over(business_window)
    next_active_month = lead(MONTH).over(business_window)
    next_month = add_months(MONTH, 1)
    transitions = active_months.select(
        MONTH,
        when(previous_active_month.isNull(), "new")
        .when(previous_active_month == add_months(MONTH, -1), "retained")
        .otherwise("returning")
        .alias("arrival"),
        when(~next_active_month.eqNullSafe(next_month), "lapsed").alias("departure"),
    )
    events = transitions.select(
        explode_variants(
            [
                {MONTH: col(MONTH), "kind": col("arrival")},
                {MONTH: next_month, "kind": col("departure")},
            ]
        )
    )
    calendar = invoices.agg(
        sequence(F.min(month), F.max(month), expr("INTERVAL 1 MONTH")).alias("all")
    )
    month_spine = calendar.select(
        explode("all").alias(MONTH), lit("calendar").alias("kind")
    )

    kind = col("kind")
    active_kinds = ["new", "retained", "returning"]
    counts = (
        events.unionByName(month_spine)
        .groupBy(MONTH)
        .agg(
            bool_or(kind == "calendar").alias("in_calendar"),
            count_if(kind.isin(active_kinds)).alias("active_count"),
            *(
                count_if(kind == name).alias(f"{name}_count")
                for name in (*active_kinds, "lapsed")
            ),
        )
    )
    return counts.filter("in_calendar").drop("in_calendar")

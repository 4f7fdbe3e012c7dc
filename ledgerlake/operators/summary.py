"""Issued and received totals per business.

Self-invoices count toward both totals. An unknown issuer and an unknown receiver are distinct parties,
so a period can have two rows with a null ``business_id``, one per role.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count_if, lit, when

from ledgerlake.functions.dates import (
    date_literal,
    trailing_month_range,
    to_month_index,
    truncate_to_month,
    month_start,
)
from ledgerlake.functions.money import amount_total, coalesce_zero, total
from ledgerlake.operators.parties import explode_non_null_parties, explode_by_role
from ledgerlake.operators.periods import filter_trailing_months
from ledgerlake.schemas import DATE, MONTH, SUMMARY
from ledgerlake.session import shuffle_partitions, tasks_for

SUMMARY_KEYS = ("business_id", MONTH, "is_unknown_issuer")
ROLE_TOTALS = ("total_amount_issued", "total_amount_received")
AUDITED_ROWS_PER_TASK = 250_000


def explode_with_summary_keys(invoices: DataFrame) -> DataFrame:
    """Explode each invoice into issuer and receiver rows and add the summary key columns."""
    return explode_by_role(
        invoices.withColumn(MONTH, truncate_to_month("issue_date"))
    ).withColumn("is_unknown_issuer", col("business_id").isNull() & col("is_issuer"))


def role_totals() -> list[Column]:
    """Return aggregate expressions for the issued and received totals over ``explode_by_role`` rows."""
    return [
        amount_total(col("is_issuer")).alias("total_amount_issued"),
        amount_total(~col("is_issuer")).alias("total_amount_received"),
    ]


def keyed_monthly_summary(invoices: DataFrame) -> DataFrame:
    """Return ``monthly_summary`` with all ``SUMMARY_KEYS`` columns, for upserts."""
    return (
        explode_with_summary_keys(invoices).groupBy(*SUMMARY_KEYS).agg(*role_totals())
    )


def monthly_summary(invoices: DataFrame) -> DataFrame:
    """Compute issued and received totals per business and month, in one scan and one pre-aggregated shuffle."""
    return keyed_monthly_summary(invoices).select(*SUMMARY.names)


def trailing_summary(invoices: DataFrame, as_of: str | date, months: int) -> DataFrame:
    """Compute issued and received totals per business for the trailing calendar months through the ``as_of`` month."""
    exploded = explode_with_summary_keys(
        filter_trailing_months(invoices, as_of, months)
    )
    return (
        exploded.groupBy("business_id", "is_unknown_issuer")
        .agg(*role_totals())
        .drop("is_unknown_issuer")
    )


def trailing_growth(summary: DataFrame, as_of: str | date, months: int) -> DataFrame:
    """Compare each business's trailing totals with the prior period of equal length, using a monthly summary.

    Growth is the change relative to the prior total, and is null unless that total is positive.
    """
    start_date, end_date = trailing_month_range(as_of, months)
    month = col(MONTH)
    is_current_period = col(MONTH) >= date_literal(start_date)
    is_in_range = month.between(
        date_literal(month_start(start_date, -months)), date_literal(end_date)
    )
    total_columns = dict(zip(("issued", "received"), ROLE_TOTALS))
    totals = (
        summary.filter(is_in_range & col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(
            *(total(name, is_current_period).alias(name) for name in ROLE_TOTALS),
            *(
                total(name, ~is_current_period).alias(f"earlier_{side}")
                for side, name in total_columns.items()
            ),
        )
    )

    def compute_growth(side: str) -> Column:
        prior_total = col(f"earlier_{side}")
        return when(
            prior_total > 0,
            (col(total_columns[side]) - prior_total).cast("double")
            / prior_total.cast("double"),
        )

    return totals.withColumns(
        {f"{side}_growth": compute_growth(side) for side in total_columns}
    )


def _totals_by_party(
    invoices: DataFrame, party_column: str, total_column: str
) -> DataFrame:
    keys = col(party_column).alias("business_id"), truncate_to_month(
        "issue_date"
    ).alias(MONTH)
    return invoices.groupBy(*keys).agg(amount_total().alias(total_column))


def issued_totals(invoices: DataFrame) -> DataFrame:
    """Return the total amount per issuer and month."""
    return _totals_by_party(invoices, "issuer_id", "total_amount_issued")


def received_totals(invoices: DataFrame) -> DataFrame:
    """Return the total amount per receiver and month."""
    return _totals_by_party(invoices, "receiver_id", "total_amount_received")


def combine_totals(issued: DataFrame, received: DataFrame) -> DataFrame:
    """Join issued and received totals from separate sources into a monthly summary."""
    joined = issued.join(received, ["business_id", MONTH], "full")
    return joined.withColumns({name: coalesce_zero(name) for name in ROLE_TOTALS})


def rolling_summary(summary: DataFrame, months: int) -> DataFrame:
    """Add rolling totals and the amounts issued one month and one year earlier to a monthly summary.

    Inactive months count toward the window length. One row per business and month bounds the window partition size.
    """
    if months < 1:
        raise ValueError(f"the number of months must be at least 1, got {months}")
    business_window = Window.partitionBy("business_id").orderBy("_month")

    def sum_over_months(column: str, start_offset: int, end_offset: int) -> Column:
        return coalesce_zero(
            F.sum(column).over(business_window.rangeBetween(start_offset, end_offset))
        )

    known_businesses = summary.filter(col("business_id").isNotNull()).withColumn(
        "_month", to_month_index(MONTH)
    )
    return known_businesses.select(
        *SUMMARY.names,
        sum_over_months("total_amount_issued", 1 - months, 0).alias("rolling_issued"),
        sum_over_months("total_amount_received", 1 - months, 0).alias(
            "rolling_received"
        ),
        sum_over_months("total_amount_issued", -1, -1).alias("issued_month_before"),
        sum_over_months("total_amount_issued", -12, -12).alias("issued_year_before"),
    )


def month_to_date_totals(invoices: DataFrame) -> DataFrame:
    """Compute month-to-date totals for each day a business traded, matching that day's daily refresh.

    Each business has at most one row per day, which bounds the window partition size.
    """
    daily_groups = explode_non_null_parties(invoices).groupBy(
        "business_id", col("issue_date").cast(DATE).alias("run_date")
    )
    mtd_window = Window.partitionBy(
        "business_id", truncate_to_month("run_date")
    ).orderBy("run_date")
    return daily_groups.agg(*role_totals()).withColumns(
        {name: coalesce_zero(F.sum(name).over(mtd_window)) for name in ROLE_TOTALS}
    )


def audit_summary(stored_summary: DataFrame, invoices: DataFrame) -> DataFrame:
    """Reconcile a stored summary with the invoices, counting missing, extra and mismatched businesses per month.

    ``amount_difference`` is the recomputed issued total minus the stored one. Null parties count as one business.
    """
    issued_column, received_column = ROLE_TOTALS
    negated_stored = stored_summary.select(*SUMMARY.names).withColumns(
        {name: -col(name) for name in ROLE_TOTALS}
    )
    negated_stored = negated_stored.withColumn("is_stored", lit(True))
    expected = monthly_summary(invoices).withColumn("is_stored", lit(False))
    is_stored = col("is_stored")
    is_expected = col("is_due")
    spark = stored_summary.sparkSession
    num_partitions = max(
        shuffle_partitions(spark),
        tasks_for(spark, stored_summary.count(), AUDITED_ROWS_PER_TASK),
    )
    # Both inputs are already aggregated. Map-side aggregation would hold them in memory without shrinking the shuffle.
    differences = (
        negated_stored.unionByName(expected)
        .repartition(num_partitions, "business_id", MONTH)
        .groupBy("business_id", MONTH)
        .agg(
            *(total(name).alias(name) for name in ROLE_TOTALS),
            bool_or(is_stored).alias("is_stored"),
            bool_or(~is_stored).alias("is_due"),
        )
    )
    is_mismatch = (col(issued_column) != 0) | (col(received_column) != 0)
    return differences.groupBy(MONTH).agg(
        count_if(~is_stored).alias("missing_businesses"),
        count_if(~is_expected).alias("excess_businesses"),
        count_if(is_stored & is_expected & is_mismatch).alias("differing_businesses"),
        total(issued_column).alias("amount_difference"),
        bool_and(is_stored & is_expected & ~is_mismatch).alias("is_current"),
    )

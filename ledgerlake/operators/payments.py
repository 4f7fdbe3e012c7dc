"""Join invoices with the bank's payment feed. A refund is a negative payment."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lit,
    max_by,
    struct,
    when,
)

from ledgerlake.functions.dates import date_literal, interval_literal
from ledgerlake.functions.money import amount_total, coalesce_zero, total
from ledgerlake.functions.rows import explode_variants
from ledgerlake.operators.as_of import aggregate_as_of
from ledgerlake.operators.joins import join_on_id
from ledgerlake.operators.periods import filter_through_date
from ledgerlake.operators.running import count_before, max_before
from ledgerlake.schemas import DATE, TOTAL
from ledgerlake.workspace import materialize


def deduplicate_payments(payments: DataFrame, *columns: str) -> DataFrame:
    """Return distinct rows of ``payment_id`` and ``columns``, since the bank may resend a payment."""
    return payments.select("payment_id", *columns).distinct()


def _with_payments(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    referenced = payments.filter(col("invoice_id").isNotNull())
    payment_totals = (
        deduplicate_payments(referenced, "invoice_id", "paid_at", "amount_usd")
        .groupBy("invoice_id")
        .agg(
            count("*").alias("payment_count"),
            amount_total().alias("paid_amount"),
            F.max("paid_at").alias("last_paid_at"),
        )
    )
    return invoices.join(payment_totals, "invoice_id", "left").withColumns(
        {
            "payment_count": coalesce("payment_count", lit(0)),
            "paid_amount": coalesce_zero("paid_amount"),
            "open_amount": (col("amount_usd") - coalesce_zero("paid_amount")).cast(
                TOTAL
            ),
        }
    )


def payment_status(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each invoice with its paid amount, outstanding balance and payment status."""
    status = (
        when(col("amount_usd") <= 0, "not_payable")
        .when(col("paid_amount") <= 0, "unpaid")
        .when(col("open_amount") > 0, "partly_paid")
        .when(col("open_amount") == 0, "paid")
        .otherwise("overpaid")
    )
    metric_columns = (
        "amount_usd",
        "payment_count",
        "paid_amount",
        "open_amount",
        "last_paid_at",
    )
    return _with_payments(invoices, payments).select(
        "invoice_id", *metric_columns, status.alias("status")
    )


def receivables_aging(
    invoices: DataFrame, payments: DataFrame, as_of: str | date
) -> DataFrame:
    """Return each issuer's outstanding receivables at the end of ``as_of``, bucketed by invoice age in days."""
    as_of_date = date_literal(as_of)
    receivables = filter_through_date(invoices, as_of).filter(
        col("issuer_id").isNotNull() & (col("amount_usd") > 0)
    )
    balances = _with_payments(
        receivables, payments.filter(col("paid_at").cast(DATE) <= as_of_date)
    )
    age_days = datediff(as_of_date, col("issue_date").cast(DATE))
    aging_buckets = {
        "age_0_30": age_days <= 30,
        "age_31_60": age_days.between(31, 60),
        "age_61_90": age_days.between(61, 90),
        "age_over_90": age_days > 90,
    }
    return (
        balances.filter(col("open_amount") > 0)
        .groupBy("issuer_id")
        .agg(
            count("*").alias("open_invoices"),
            total("open_amount").alias("open_amount"),
            *(
                total("open_amount", in_bucket).alias(name)
                for name, in_bucket in aging_buckets.items()
            ),
        )
    )


def payment_habits(
    invoices: DataFrame, payments: DataFrame, term_days: int = 30
) -> DataFrame:
    """Summarize each receiver's payable invoices: number settled, days to settle and outstanding balance.

    A fully paid invoice counts as settled on the date of its last payment, or on its issue date
    if it was prepaid. It is late if settlement took more than ``term_days`` calendar days.
    """
    payables = invoices.filter(col("receiver_id").isNotNull() & (col("amount_usd") > 0))
    is_open = col("open_amount") > 0
    delay = datediff(col("last_paid_at").cast(DATE), col("issue_date").cast(DATE))
    days_to_settle = when(~is_open, greatest(delay, lit(0)))
    return (
        _with_payments(payables, payments)
        .groupBy("receiver_id")
        .agg(
            count("*").alias("invoice_count"),
            count(days_to_settle).alias("settled_count"),
            count_if(days_to_settle > term_days).alias("late_count"),
            avg(days_to_settle).alias("mean_days_to_settle"),
            F.max(days_to_settle).alias("max_days_to_settle"),
            total("open_amount", is_open).alias("open_amount"),
        )
    )


def match_unreferenced_payments(
    payments: DataFrame, invoices: DataFrame, max_age: timedelta = timedelta(days=90)
) -> DataFrame:
    """For each payment without an invoice id, propose the latest invoice with the same payer and amount.

    Subscriptions can give one payer many identical invoices and payments, so a many-to-many join is avoided.
    The candidate count is the running invoice count at payment time minus those older than ``max_age``.
    """
    join_keys = ["payer_id", "amount_usd"]
    unreferenced = materialize(
        deduplicate_payments(
            payments.filter(col("invoice_id").isNull()), *join_keys, "paid_at"
        ),
        "payments",
    )
    payer_invoices = invoices.select(
        col("receiver_id").alias("payer_id"), "amount_usd", "issue_date", "invoice_id"
    )
    candidates = materialize(
        join_on_id(
            payer_invoices,
            unreferenced.select(*join_keys).distinct(),
            join_keys,
            "left_semi",
        ),
        "billed",
    )

    latest_then_lowest_id = struct(
        "issue_date", bitwise_not("invoice_id"), "invoice_id"
    )
    events = candidates.withColumn("candidate", latest_then_lowest_id)
    cutoff = col("paid_at") - interval_literal(max_age + timedelta(microseconds=1))
    window_bounds = [
        {"issue_date": col("paid_at"), "sign": lit(1)},
        {"issue_date": cutoff, "sign": lit(-1)},
    ]
    running_counts = aggregate_as_of(
        unreferenced.select("payment_id", *join_keys, explode_variants(window_bounds)),
        events,
        join_keys,
        "issue_date",
        {
            "so_far": count_before(col("candidate").isNotNull()),
            "best": max_before(col("candidate")),
        },
        tie_breakers=["invoice_id", "payment_id"],
    )
    candidate_count = F.sum(col("sign") * col("so_far"))
    best_match = when(candidate_count > 0, max_by("best.invoice_id", "sign"))
    return running_counts.groupBy("payment_id").agg(
        candidate_count.alias("candidate_count"), best_match.alias("invoice_id")
    )

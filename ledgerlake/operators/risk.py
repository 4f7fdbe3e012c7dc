"""Rule-based risk signals: scores based on issuer history, duplicate billing and outliers."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from ledgerlake.functions.dates import (
    MICROS_PER_SECOND,
    micros_between,
    timedelta_to_micros,
    truncate_to_month,
    to_epoch_micros,
)
from ledgerlake.functions.money import amount_total, coalesce_zero
from ledgerlake.functions.rows import explode_variants, concat_matching_names
from ledgerlake.operators.joins import join_on_id
from ledgerlake.operators.quantiles import exact_percentiles
from ledgerlake.operators.running import (
    count_before,
    max_before,
    with_running_aggregates,
    sum_before,
)
from ledgerlake.schemas import MONTH, TOTAL
from ledgerlake.workspace import ScratchTable, materialize

# Takes invoices with their issuer's ``history_count`` and ``history_total`` and returns the score column.
RiskModel = Callable[[DataFrame], Column]


def _filter_non_null_issuer(invoices: DataFrame) -> DataFrame:
    return invoices.filter(col("issuer_id").isNotNull())


def verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null ``is_fraud`` verdict for each invoice."""
    latest_verdict = max_by("is_fraud", struct("reviewed_at", "review_id")).alias(
        "is_fraud"
    )
    return (
        reviews.filter(col("is_fraud").isNotNull())
        .groupBy("invoice_id")
        .agg(latest_verdict)
    )


def issuer_history(invoices: DataFrame) -> DataFrame:
    """Return the invoice count and total amount per issuer."""
    aggregates = F.count("*").alias("history_count"), amount_total().alias(
        "history_total"
    )
    return _filter_non_null_issuer(invoices).groupBy("issuer_id").agg(*aggregates)


def amount_over_mean(invoices: DataFrame) -> Column:
    """Return the default risk score: the amount divided by the issuer's mean, or null unless the mean is positive."""
    mean = invoices["history_total"].cast("double") / invoices["history_count"]
    return when(
        invoices["history_total"] > 0, invoices["amount_usd"].cast("double") / mean
    )


def score_invoices(
    invoices: DataFrame, history: DataFrame, model: RiskModel = amount_over_mean
) -> DataFrame:
    """Add the ``issuer_history`` columns and the model's ``risk_score`` to invoices."""
    enriched = join_on_id(invoices, history, "issuer_id").fillna(0, ["history_count"])
    return enriched.withColumn("risk_score", model(enriched).cast("double"))


def risk_features(
    invoices: DataFrame, lookback: timedelta = timedelta(days=30)
) -> DataFrame:
    """Compute point-in-time features for each invoice from its issuer's strictly earlier invoices.

    Spark re-aggregates a sliding window frame for every row. To avoid that cost, lookback features are
    the running totals at the invoice minus those at a marker row placed ``lookback`` earlier.
    """
    timestamped = _filter_non_null_issuer(invoices).withColumn(
        "issued", to_epoch_micros("issue_date")
    )
    issued_micros = col("issued")
    is_invoice = col("amount").isNotNull()
    invoice_and_marker = [
        {"time": issued_micros, "amount": col("amount_usd")},
        {"time": issued_micros - timedelta_to_micros(lookback), "amount": lit(None)},
    ]
    running_aggregates = {
        "count": count_before(is_invoice),
        "sum": sum_before(col("amount")),
        "last_time": max_before(when(is_invoice, col("time"))),
    }
    timeline = timestamped.select(
        "invoice_id", "issuer_id", explode_variants(invoice_and_marker)
    )

    def get_invoice_value(value: Column) -> Column:
        return F.max(when(is_invoice, value))

    def diff_from_marker(name: str) -> Column:
        return F.sum(when(is_invoice, col(name)).otherwise(-col(name)))

    by_issuer = with_running_aggregates(
        timeline, ["issuer_id"], ["time"], running_aggregates, ties=True
    )
    pairs = timestamped.filter(col("receiver_id").isNotNull()).select(
        "invoice_id", "issuer_id", "receiver_id", issued_micros
    )
    by_pair = with_running_aggregates(
        pairs,
        ["issuer_id", "receiver_id"],
        ["issued"],
        {"pair_count": count_before()},
        ties=True,
    )
    return (
        by_issuer.unionByName(
            by_pair.drop("receiver_id", "issued"), allowMissingColumns=True
        )
        .groupBy("invoice_id", "issuer_id")
        .agg(
            get_invoice_value(col("count")).alias("prior_count"),
            get_invoice_value(try_divide(col("sum").cast("double"), "count")).alias(
                "prior_mean"
            ),
            get_invoice_value(
                (col("time") - col("last_time")) / MICROS_PER_SECOND
            ).alias("seconds_since_previous"),
            diff_from_marker("count").alias(f"count_{lookback.days}d"),
            coalesce_zero(diff_from_marker("sum")).alias(f"amount_{lookback.days}d"),
            F.max("pair_count").alias("pair_prior_count"),
        )
    )


def risk_score_backtest(
    invoices: DataFrame,
    reviews: DataFrame,
    thresholds: Sequence[int] = (1, 2, 3, 5, 10),
) -> DataFrame:
    """Evaluate the default score against review verdicts: confusion matrix, precision and recall per threshold.

    Each invoice is scored against its issuer's invoices from prior months, so a window partition has one row per
    month. Thresholds are checked by cross-multiplying instead of dividing, which keeps ties exact.
    """
    invoices_with_month = invoices.withColumn(MONTH, truncate_to_month("issue_date"))
    prior_months_window = (
        Window.partitionBy("issuer_id")
        .orderBy(MONTH)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    history = (
        _filter_non_null_issuer(invoices_with_month)
        .groupBy("issuer_id", MONTH)
        .agg(
            F.sum(F.count("*")).over(prior_months_window).alias("history_count"),
            F.sum(F.sum("amount_usd"))
            .over(prior_months_window)
            .cast(TOTAL)
            .alias("history_total"),
        )
    )
    labeled = join_on_id(
        invoices_with_month.join(verdicts(reviews), "invoice_id"),
        history,
        ["issuer_id", MONTH],
    )

    def build_confusion_matrix(threshold: int) -> Column:
        history_total = col("history_total")
        is_fraud = col("is_fraud")
        meets_threshold = (
            col("amount_usd") * col("history_count") >= history_total * threshold
        )
        is_alert = coalesce((history_total > 0) & meets_threshold, lit(False))
        return struct(
            lit(threshold).alias("threshold"),
            count_if(is_alert & is_fraud).alias("true_positives"),
            count_if(is_alert & ~is_fraud).alias("false_positives"),
            count_if(~is_alert & is_fraud).alias("false_negatives"),
            count_if(~is_alert & ~is_fraud).alias("true_negatives"),
        )

    counts = labeled.agg(
        array(*map(build_confusion_matrix, thresholds)).alias("all")
    ).select(inline("all"))
    true_positives = col("true_positives")
    return counts.withColumns(
        {
            "alert_precision": try_divide(
                true_positives, true_positives + col("false_positives")
            ),
            "alert_recall": try_divide(
                true_positives, true_positives + col("false_negatives")
            ),
        }
    )


def duplicate_invoices(
    invoices: DataFrame, max_gap: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Return invoices issued within ``max_gap`` of the previous invoice with the same parties and amount."""
    match_keys = ["issuer_id", "receiver_id", "amount_usd"]
    order_by = ["issue_date", "invoice_id"]
    candidates = _filter_non_null_issuer(invoices).filter(
        col("receiver_id").isNotNull()
    )
    with_previous = with_running_aggregates(
        candidates, match_keys, order_by, {"previous": max_before(struct(*order_by))}
    )
    gap_seconds = (
        micros_between(col("previous.issue_date"), col("issue_date"))
        / MICROS_PER_SECOND
    )
    return with_previous.select(
        "invoice_id",
        *match_keys,
        col("previous.invoice_id").alias("previous_invoice_id"),
        gap_seconds.alias("gap_seconds"),
    ).filter(col("gap_seconds") <= max_gap.total_seconds())


def amount_outliers(
    invoices: DataFrame, mad_threshold: int = 10, min_invoices: int = 10
) -> DataFrame:
    """Return invoices more than ``mad_threshold`` median absolute deviations (MAD) from their issuer's median amount.

    Medians are used because a single extreme amount would skew the mean enough to go undetected.
    """
    amounts = _filter_non_null_issuer(invoices).select(
        "invoice_id", "issuer_id", "amount_usd"
    )
    deviation = F.abs(col("amount_usd") - col("median_amount"))
    count = col("count")

    def compute_median(
        df: DataFrame, order_by: list[str], name: str, *aggregates: Column
    ) -> DataFrame:
        return exact_percentiles(
            df, ["issuer_id"], order_by, {name: 50}, *aggregates, weight=count
        )

    with ScratchTable(
        amounts.groupBy("issuer_id", "amount_usd").count(), "amount-counts"
    ) as counts:
        medians = compute_median(
            counts.rows, ["amount_usd"], "median_amount", F.sum(count).alias("size")
        )
        with ScratchTable(
            medians.filter(col("size") >= min_invoices).drop("size"), "medians"
        ) as eligible_medians:
            deviations = join_on_id(
                counts.rows, eligible_medians.rows, "issuer_id", "inner"
            ).withColumn("deviation", deviation)
            median_amount = F.max("median_amount").alias("median_amount")
            issuer_stats = materialize(
                compute_median(
                    deviations,
                    ["deviation", "amount_usd"],
                    "median_deviation",
                    median_amount,
                ),
                "spreads",
            )
    enriched = join_on_id(
        amounts, issuer_stats.filter(col("median_deviation") > 0), "issuer_id", "inner"
    )
    return enriched.filter(deviation > col("median_deviation") * mad_threshold)


def review_queue(
    flagged_by_rule: Mapping[str, DataFrame], reviews: DataFrame
) -> DataFrame:
    """Return one row per flagged invoice that has no verdict yet, with all its ``reasons``.

    ``flagged_by_rule`` maps each rule name to the invoices it flagged, including their issuer and amount.
    """
    invoice_columns = ["invoice_id", "issuer_id", "amount_usd"]
    flags = [
        flagged.select(*invoice_columns, lit(rule).alias("rule"))
        for rule, flagged in flagged_by_rule.items()
    ]
    reasons = concat_matching_names(
        {rule: bool_or(col("rule") == rule) for rule in flagged_by_rule}
    )
    return (
        reduce(DataFrame.unionByName, flags)
        .join(verdicts(reviews), "invoice_id", "left_anti")
        .groupBy(*invoice_columns)
        .agg(F.count("*").alias("reason_count"), reasons.alias("reasons"))
    )

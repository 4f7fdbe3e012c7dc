"""Forecasts of the total amount each business will issue in a month.

The forecast blends two outlier-robust predictors: the median of recent monthly totals, and the recent
monthly invoice rate times the issuer's typical amount. Blend weights are chosen by grid search to
minimise absolute error over all months before the forecast month.
"""

from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    expm1,
    lit,
    months_between,
    sequence,
    sort_array,
    when,
)

from ledgerlake.functions.dates import date_literal, truncate_to_month, month_start
from ledgerlake.functions.money import amount_total, total
from ledgerlake.models.amounts import log_mean, log_sum_aggregates
from ledgerlake.operators.periods import filter_before_date
from ledgerlake.workspace import materialize

MEDIAN_MONTHS = 5
# Monthly decay factor for the exponentially weighted invoice rate.
RATE_DECAY = 0.75
# Candidate weights for the median and rate-based predictors.
BLEND_WEIGHT_GRID = tuple(
    product((0.0, 0.25, 0.5, 0.75, 1.0), (0.0, 0.25, 0.5, 0.75, 1.0, 1.25, 1.5))
)


def _build_forecast_examples(invoices: DataFrame, month: date) -> DataFrame:
    """Build predictors and actuals per issuer for each month after its first, through ``month`` (``months_back`` 0)."""
    age_months = months_between(
        date_literal(month), truncate_to_month("issue_date")
    ).cast("int")
    monthly = (
        filter_before_date(invoices, month_start(month, 1))
        .filter(col("issuer_id").isNotNull())
        .groupBy(col("issuer_id").alias("business_id"), age_months.alias("age"))
        .agg(amount_total().alias("amount"), *log_sum_aggregates())
    )
    lag = col("age") - col("months_back")
    is_past = lag > 0
    recent_totals = array(
        *(total("amount", lag == n).cast("double") for n in range(1, MEDIAN_MONTHS + 1))
    )
    month_weight = (1 - RATE_DECAY) * F.pow(RATE_DECAY, lag - 1)
    examples = (
        # Each issuer has one row per month, so its examples can be built in one partition without another shuffle.
        monthly.repartition("business_id")
        .withColumn("months_back", explode(sequence(lit(0), "age")))
        .groupBy("business_id", "months_back")
        .agg(
            total("amount", lag == 1).alias("previous_amount"),
            total("amount", lag == 0).alias("actual_amount"),
            sort_array(recent_totals)[MEDIAN_MONTHS // 2].alias("median"),
            F.sum(
                when(is_past, col("log_count") * month_weight).cast("decimal(18,6)")
            ).alias("rate"),
            *(
                F.sum(when(is_past, col(name))).alias(name)
                for name in ("log_count", "log_sum")
            ),
        )
    )
    rate_forecast = col("rate").cast("double") * expm1(log_mean())
    return examples.filter(col("log_count").isNotNull()).withColumn(
        "by_rate", rate_forecast
    )


def _blend_predictors(weights: tuple[float, float]) -> Column:
    return weights[0] * col("median") + weights[1] * col("by_rate")


def forecast_issued_totals(invoices: DataFrame, month: str | date) -> DataFrame:
    """Return the forecast for ``month`` with the previous and actual totals, for each issuer with earlier invoices."""
    examples = materialize(
        _build_forecast_examples(invoices, month_start(month)), "forecast-cases"
    )
    # Sum errors in whole dollars so the selected weights do not depend on summation order.
    error_aggregates = [
        F.sum(
            ceil(
                F.abs(col("actual_amount").cast("double") - _blend_predictors(weights))
            )
        )
        for weights in BLEND_WEIGHT_GRID
    ]
    backtest_errors = (
        examples.filter(col("months_back") > 0).agg(*error_aggregates).first()
    )
    best_weights = (
        (0.0, 1.0)
        if backtest_errors[0] is None
        else min(zip(backtest_errors, BLEND_WEIGHT_GRID))[1]
    )
    return examples.filter(col("months_back") == 0).select(
        "business_id",
        "previous_amount",
        "actual_amount",
        _blend_predictors(best_weights).alias("forecast_amount"),
    )

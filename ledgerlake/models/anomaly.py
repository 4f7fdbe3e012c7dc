"""Unsupervised anomaly scoring for invoices.

Each issuer is profiled by its amount distribution, its time-of-day distribution, its share of amounts that
are multiples of 100, and its share of invoices to one-off receivers. An invoice's score is its surprisal
under that profile. Profiles are smoothed towards a global prior, so issuers with few invoices are scored
mostly against platform-wide statistics.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    hour,
    lit,
    log,
    log1p,
    pmod,
)

from ledgerlake.models.amounts import (
    log_amount,
    log_mean,
    log_sum_aggregates,
    log_variance,
)
from ledgerlake.operators.joins import join_on_id
from ledgerlake.workspace import ScratchTable, materialize

# Weight of the global prior, as a pseudo-count of invoices.
PRIOR_INVOICES = 20
# Log amounts are modelled with a Student's t distribution, whose heavy tails keep one feature from dominating the score.
DEGREES_OF_FREEDOM = 8
HOURS_PER_DAY_PART = 3

# Number of possible values for each categorical feature.
_FEATURE_CARDINALITIES = {
    "day_part": 24 // HOURS_PER_DAY_PART,
    "is_whole_hundreds": 2,
    "is_one_off": 2,
}


def _with_anomaly_features(invoices: DataFrame) -> DataFrame:
    pair_keys = ["issuer_id", "receiver_id"]
    amount = col("amount_usd")
    one_off_pairs = invoices.groupBy(*pair_keys).count().filter(col("count") == 1)
    return join_on_id(invoices, one_off_pairs, pair_keys).select(
        "invoice_id",
        # Invoices with a null issuer share a single placeholder profile.
        coalesce("issuer_id", lit(0)).alias("issuer"),
        col("issuer_id").isNull().alias("is_unknown"),
        amount,
        (hour("issue_date") / HOURS_PER_DAY_PART).cast("int").alias("day_part"),
        ((amount > 0) & (pmod(amount, lit(100)) == 0))
        .cast("int")
        .alias("is_whole_hundreds"),
        col("count").isNotNull().cast("int").alias("is_one_off"),
    )


def compute_anomaly_scores(invoices: DataFrame) -> DataFrame:
    """Return a finite, non-negative ``anomaly_score`` for each invoice. Higher scores are more anomalous."""
    issuer_keys = ["issuer", "is_unknown"]
    invoice_count = col("log_count")
    features = materialize(_with_anomaly_features(invoices), "traits")
    indicators = {
        f"{feature}_{value}": col(feature) == value
        for feature, n in _FEATURE_CARDINALITIES.items()
        for value in range(n)
    }
    profiles = ScratchTable(
        features.groupBy(*issuer_keys).agg(
            *log_sum_aggregates(),
            *(
                count_if(condition).alias(name)
                for name, condition in indicators.items()
            ),
        ),
        "habits",
        invoices=F.sum(invoice_count),
        scatter=F.sum(ceil(log_variance() * invoice_count)),
        **{name: F.sum(name) for name in indicators},
    )

    def smoothed_mean(issuer_sum: Column, metric: str) -> Column:
        global_mean = ((profiles[metric] or 0) + 1) / ((profiles["invoices"] or 0) + 1)
        return (issuer_sum + PRIOR_INVOICES * global_mean) / (
            invoice_count + PRIOR_INVOICES
        )

    def feature_surprisal(feature: str) -> Column:
        probabilities = [
            smoothed_mean(col(name), name)
            for name in (
                f"{feature}_{value}" for value in range(_FEATURE_CARDINALITIES[feature])
            )
        ]
        return -log(array(*probabilities)[col(feature)])

    deviation = log_amount() - log_mean()
    variance = smoothed_mean(log_variance() * invoice_count, "scatter")
    amount_surprisal = (
        (DEGREES_OF_FREEDOM + 1)
        / 2
        * log1p(deviation * deviation / variance / DEGREES_OF_FREEDOM)
    )
    score = reduce(
        add, map(feature_surprisal, _FEATURE_CARDINALITIES), amount_surprisal
    )
    return join_on_id(features, profiles.rows, issuer_keys, "inner").select(
        "invoice_id", score.alias("anomaly_score")
    )

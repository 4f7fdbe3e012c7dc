"""A logistic regression fraud model with interpretable features, trained on analyst verdicts.

Features are derived only from the invoice itself and earlier invoices. The fitted model is a short
list of weights, so scoring is a plain column expression that is identical for batch and streaming.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import reduce
from math import log
from operator import add
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    create_map,
    exp,
    greatest,
    least,
    lit,
    log1p,
    pmod,
    sqrt,
    weekday,
)
from pyspark.sql.types import DoubleType, MapType

from ledgerlake.functions.dates import truncate_to_month, timestamp_literal
from ledgerlake.functions.rows import alias_columns
from ledgerlake.models.amounts import (
    LOG_SUM_COLUMNS,
    log_amount,
    log_mean,
    log_sum_aggregates,
    log_variance,
)
from ledgerlake.operators.joins import join_on_id
from ledgerlake.operators.periods import filter_before_date
from ledgerlake.operators.risk import verdicts
from ledgerlake.schemas import MONTH, TEXT, schema
from ledgerlake.sources.batches import BatchTable
from ledgerlake.sources.sorted import KeySet, get_or_create_sorted_table
from ledgerlake.workspace import ScratchTable

REGULARISATION = 0.01
MAX_ITERATIONS = 100
# Gradients are summed across tasks in non-deterministic order. Rounding the weights masks that floating-point noise.
WEIGHT_DECIMALS = 4

_PAIR_KEYS = ["issuer_id", "receiver_id"]
_MODEL_SCHEMA = schema(intercept=DoubleType(), weights=MapType(TEXT, DoubleType()))

_log = logging.getLogger(__name__)


def _first_trades(invoices: DataFrame) -> DataFrame:
    return invoices.groupBy(*_PAIR_KEYS).agg(
        F.min("issue_date").alias("first_trade_at")
    )


def get_verdicts_before(reviews: DataFrame, cutoff_date: str | date) -> DataFrame:
    """Return verdicts based only on reviews made before ``cutoff_date``."""
    return verdicts(reviews.filter(col("reviewed_at") < timestamp_literal(cutoff_date)))


def with_history_features(df: DataFrame, invoices: DataFrame) -> DataFrame:
    """Add issuer amount statistics from prior months and each pair's first trade time to ``df``, a subset of ``invoices``."""
    prior_months_window = (
        Window.partitionBy("issuer_id")
        .orderBy(MONTH)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    month = truncate_to_month("issue_date").alias(MONTH)
    amount_stats = invoices.groupBy("issuer_id", month).agg(*log_sum_aggregates())
    amount_stats = amount_stats.withColumns(
        {name: F.sum(name).over(prior_months_window) for name in LOG_SUM_COLUMNS}
    )
    with_amount_stats = join_on_id(
        df.withColumn(MONTH, month), amount_stats, ["issuer_id", MONTH]
    )
    return join_on_id(with_amount_stats, _first_trades(invoices), _PAIR_KEYS)


class HistorySnapshot:
    """The same features as ``with_history_features``, precomputed for scoring future invoices."""

    def __init__(self, past_invoices: DataFrame):
        self._amounts = get_or_create_sorted_table(
            past_invoices.groupBy("issuer_id").agg(*log_sum_aggregates()), "issuer_id"
        )
        self._first_trades = get_or_create_sorted_table(
            _first_trades(past_invoices), *_PAIR_KEYS
        )

    def attach(self, invoices: DataFrame) -> DataFrame:
        """Join the history features onto ``invoices``."""
        amount_stats = self._amounts.read(KeySet(invoices.select("issuer_id")))
        first_trades = self._first_trades.read(KeySet(invoices.select(*_PAIR_KEYS)))
        return join_on_id(
            join_on_id(invoices, amount_stats, "issuer_id"), first_trades, _PAIR_KEYS
        )


def build_fraud_features() -> dict[str, Column]:
    """Return the model's feature expressions for invoices with history features. Nulls default to 0."""
    amount = col("amount_usd")
    hour = F.hour("issue_date")
    excess = least(greatest(log_amount() - log_mean(), lit(0.0)), lit(4.0))
    is_trade = (col("issuer_id") != col("receiver_id")) & (amount > 0)
    features = {
        "log_amount": log_amount(),
        "excess_over_usual": excess,
        "excess_in_spreads": least(excess / sqrt(log_variance() + 0.25), lit(4.0)),
        "log_history_size": log1p("log_count"),
        "has_no_history": col("log_count").isNull(),
        "is_whole_hundreds": (amount > 0) & (pmod(amount, lit(100)) == 0),
        "is_repeat_trade": col("first_trade_at") < col("issue_date"),
        "is_trade": is_trade,
        "is_night": hour < 5,
        "is_evening": hour >= 21,
        "is_weekend": weekday("issue_date") >= 5,
    }
    return {
        name: coalesce(expr.cast("double"), lit(0.0)) for name, expr in features.items()
    }


@dataclass(frozen=True)
class FraudModel:
    """Logistic model whose fraud log-odds are ``intercept`` plus the weighted sum of ``build_fraud_features``."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def train(
        cls, invoices: DataFrame, reviews: DataFrame, cutoff_date: str | date
    ) -> Self:
        """Train on invoices issued and reviews made before ``cutoff_date``."""
        past_invoices = filter_before_date(invoices, cutoff_date)
        return cls.fit(
            with_history_features(
                past_invoices.join(
                    get_verdicts_before(reviews, cutoff_date), "invoice_id"
                ),
                past_invoices,
            )
        )

    @classmethod
    def fit(cls, labelled_invoices: DataFrame) -> Self:
        """Fit the model on invoices with history features and an ``is_fraud`` label."""
        features = build_fraud_features()
        is_fraud = col("is_fraud")
        training_data = labelled_invoices.select(is_fraud, *alias_columns(features))
        with ScratchTable(
            training_data,
            "examples",
            frauds=count_if(is_fraud),
            others=count_if(~is_fraud),
        ) as examples:
            if not (examples["frauds"] and examples["others"]):
                return cls(log((examples["frauds"] + 1) / (examples["others"] + 1)), {})
            vectors = examples.rows.select(
                is_fraud.cast("double").alias("label"),
                array_to_vector(array(*features)).alias("features"),
            )
            model = LogisticRegression(
                regParam=REGULARISATION, maxIter=MAX_ITERATIONS
            ).fit(vectors)
        if model.summary.totalIterations >= MAX_ITERATIONS:
            _log.warning(
                "the fraud model had not converged after %d iterations", MAX_ITERATIONS
            )
        weights = [
            round(float(weight), WEIGHT_DECIMALS)
            for weight in model.coefficients.toArray()
        ]
        return cls(
            round(model.intercept, WEIGHT_DECIMALS), dict(zip(features, weights))
        )

    def score(self, invoices: DataFrame) -> DataFrame:
        """Add ``fraud_probability`` to invoices that already have history features."""
        terms = [
            expr * self.weights[name]
            for name, expr in build_fraud_features().items()
            if name in self.weights
        ]
        log_odds = reduce(add, terms, lit(self.intercept))
        return invoices.withColumn("fraud_probability", 1 / (1 + exp(-log_odds)))

    def save(self, spark: SparkSession, root: str) -> None:
        """Save the model as the next version under ``root``."""
        weights = create_map(
            *(lit(part) for entry in self.weights.items() for part in entry)
        )
        columns = {
            "intercept": lit(self.intercept),
            "weights": weights.cast(_MODEL_SCHEMA["weights"].dataType),
        }
        BatchTable(spark, root, _MODEL_SCHEMA).commit(
            spark.range(1, numPartitions=1).withColumns(columns)
        )

    @staticmethod
    def is_saved(spark: SparkSession, root: str) -> bool:
        """Return whether a saved model version exists under ``root``."""
        return bool(BatchTable(spark, root, _MODEL_SCHEMA).batches())

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> Self:
        """Load the latest model version under ``root``."""
        saved = BatchTable(spark, root, _MODEL_SCHEMA).read_last().first()
        if saved is None:
            raise FileNotFoundError(f"no saved fraud model under {root}")
        return cls(saved.intercept, saved.weights)

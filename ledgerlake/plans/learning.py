"""Batch model training and inference plans."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerlake.functions.dates import timestamp_literal
from ledgerlake.models import anomaly, forecast, fraud, note_topics, quality, segments
from ledgerlake.operators.risk import verdicts
from ledgerlake.plans.defaults import TRAINING_END, resolve_output_dir
from ledgerlake.sources.tables import publish_table, read_table, read_tables
from ledgerlake.workspace import ScratchTable

_log = logging.getLogger(__name__)


def _report_metrics(metrics: DataFrame, root: str) -> None:
    saved_metrics = publish_table(metrics, root, "quality")
    _log.info("quality on held-out labels: %s", saved_metrics.first().asDict())


def train_risk_model(
    spark: SparkSession,
    data_dir: str,
    training_end: str | date = TRAINING_END,
    output: str | None = None,
) -> DataFrame:
    """Train a fraud model and score invoices issued from ``training_end`` on. Save the model, scores and metrics."""
    invoices, reviews = read_tables(spark, data_dir, "invoices", "risk_reviews")
    root = resolve_output_dir(spark, output)
    # History features use only data that precedes each invoice, so one pass serves both training and scoring.
    in_scoring_period = col("issue_date") >= timestamp_literal(training_end)
    with_labels = invoices.join(
        fraud.get_verdicts_before(reviews, training_end), "invoice_id", "left"
    )
    model_input = with_labels.filter(in_scoring_period | col("is_fraud").isNotNull())
    with ScratchTable(
        fraud.with_history_features(model_input, invoices), "histories"
    ) as features:
        model = fraud.FraudModel.fit(features.rows.filter(~in_scoring_period))
        scored = model.score(features.rows.filter(in_scoring_period))
        scores = publish_table(
            scored.select("invoice_id", "fraud_probability"), root, "scores"
        )
    model.save(spark, f"{root}/model")
    labeled_scores = scores.join(verdicts(reviews), "invoice_id")
    _report_metrics(
        quality.evaluate_ranking(labeled_scores, "fraud_probability", "is_fraud"), root
    )
    return scores


def learned_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each invoice. The fraud label is joined for evaluation only."""
    invoices, reviews = read_tables(spark, data_dir, "invoices", "risk_reviews")
    return anomaly.compute_anomaly_scores(invoices).join(
        verdicts(reviews), "invoice_id", "left"
    )


def business_segments(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Cluster businesses into five segments by issued and received invoice volume."""
    return segments.segment_businesses(
        read_table(spark, data_dir, "invoices"), seed=seed
    )


def forecast_issued_totals(
    spark: SparkSession, data_dir: str, month: str | date = "2024-01-01"
) -> DataFrame:
    """Forecast each business's total issued amount for ``month`` from the preceding months."""
    return forecast.forecast_issued_totals(
        read_table(spark, data_dir, "invoices"), month
    )


def classify_notes(
    spark: SparkSession,
    data_dir: str,
    training_end: str | date = TRAINING_END,
    output: str | None = None,
) -> DataFrame:
    """Train a topic classifier and predict each support note's category. Save the predictions and metrics."""
    root = resolve_output_dir(spark, output)
    was_training = (col("written_at") < timestamp_literal(training_end)) & col(
        "category"
    ).isNotNull()
    notes = read_table(spark, data_dir, "support_notes").withColumn(
        "was_training", was_training
    )
    predictions = note_topics.classify_notes(notes, notes.filter("was_training"))
    columns = "note_id", "was_training", "predicted_category"
    saved_predictions = publish_table(
        predictions.select(*columns, "category"), root, "predictions"
    )
    held_out = saved_predictions.filter(~col("was_training"))
    _report_metrics(
        quality.evaluate_classification(held_out, "predicted_category", "category"),
        root,
    )
    return saved_predictions.select(*columns)

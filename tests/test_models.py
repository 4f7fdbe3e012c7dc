"""Tests for model accuracy on held-out labels, determinism and absence of data leakage."""

from collections import Counter
from datetime import date
from math import isfinite

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from ledgerlake.models import quality
from ledgerlake.models.anomaly import compute_anomaly_scores
from ledgerlake.models.forecast import _build_forecast_examples, forecast_issued_totals
from ledgerlake.models.fraud import FraudModel, HistorySnapshot, with_history_features
from ledgerlake.models.note_topics import classify_notes
from ledgerlake.models.segments import segment_businesses
from ledgerlake.operators.change_log import new_invoices
from ledgerlake.operators.periods import filter_before_date
from ledgerlake.operators.risk import verdicts
from ledgerlake.plans import learning, streams
from ledgerlake.plans.defaults import STREAM_START, TRAINING_END
from ledgerlake.sources.tables import read_table, read_tables
from tests.support import (
    at,
    collect_by_key,
    create_dataframe,
    invoice,
    rows,
    fetch_sql_rows,
)


@pytest.fixture(scope="module")
def labels(spark, medium_dir):
    return collect_by_key(verdicts(read_table(spark, medium_dir, "risk_reviews")))


def _area_under_roc(scores: dict, labels: dict) -> float:
    positives, negatives = (
        np.array([s for key, s in scores.items() if labels.get(key) is label])
        for label in (True, False)
    )
    return float((np.sign(positives[:, None] - negatives).mean() + 1) / 2)


def test_auc_gives_ties_half_credit(spark, tiny_slices):
    cases = [
        (n, float(n * 7 % 11), [True, False, False, None][n % 4]) for n in range(60)
    ]
    report = quality.evaluate_ranking(
        spark.createDataFrame(cases, ["id", "score", "label"]), "score", "label"
    )
    expected = _area_under_roc(
        {n: score for n, score, _ in cases}, {n: label for n, _, label in cases}
    )
    assert tuple(report.first()) == (15, 30, pytest.approx(expected))


def test_fraud_model_holdout_auc_meets_threshold_and_is_reported(
    spark, medium_dir, root, labels
):
    scores = collect_by_key(learning.train_risk_model(spark, medium_dir, output=root))
    holdout_rows = fetch_sql_rows(
        medium_dir,
        f"SELECT invoice_id FROM invoices WHERE issue_date >= '{TRAINING_END}'",
    )
    assert scores.keys() == {invoice_id for (invoice_id,) in holdout_rows}
    auc = _area_under_roc(scores, labels)
    assert auc >= 0.8
    assert spark.read.parquet(
        f"{root}/quality"
    ).first().area_under_roc == pytest.approx(auc)


def test_future_invoices_and_reviews_do_not_leak_into_model_or_scores(spark, odd_dir):
    invoices, reviews = read_tables(spark, odd_dir, "invoices", "risk_reviews")
    is_after_training = col("reviewed_at").cast("date") >= TRAINING_END
    relabeled_reviews = reviews.withColumn(
        "is_fraud", when(is_after_training, True).otherwise(col("is_fraud"))
    )
    invoice_subset = filter_before_date(invoices, "2023-11-15")
    model = FraudModel.train(invoices, reviews, TRAINING_END)
    assert model.weights and model == FraudModel.train(
        invoice_subset.repartition(5), relabeled_reviews, TRAINING_END
    )
    all_scores, subset_scores = (
        collect_by_key(
            model.score(with_history_features(df, df)).select(
                "invoice_id", "fraud_probability"
            )
        )
        for df in (invoices, invoice_subset)
    )
    assert subset_scores.items() < all_scores.items()
    assert all(0 <= probability <= 1 for probability in all_scores.values())


def test_model_trained_without_fraud_is_constant_and_can_be_saved(spark, root):
    reviews = create_dataframe(spark, "risk_reviews", [(1, 1, at("2024-01-20"), False)])
    model = FraudModel.train(
        create_dataframe(spark, "invoices", [invoice(1)]), reviews, "2024-02-01"
    )
    with pytest.raises(FileNotFoundError):
        FraudModel.load(spark, root)
    model.save(spark, root)
    assert FraudModel.load(spark, root) == model and not model.weights


def test_streaming_scores_match_batch_scores_from_saved_model(
    spark, medium_dir, root, labels
):
    columns = "invoice_id", "fraud_probability"
    stream_scores = collect_by_key(
        streams.stream_model_scoring(spark, medium_dir, output=root).select(*columns)
    )
    invoices, archive = read_tables(spark, medium_dir, "invoices", "invoice_messages")
    features = HistorySnapshot(filter_before_date(invoices, STREAM_START)).attach(
        new_invoices(archive)
    )
    assert stream_scores == collect_by_key(
        FraudModel.load(spark, f"{root}/model").score(features).select(*columns)
    )
    assert _area_under_roc(stream_scores, labels) >= 0.8


def test_anomaly_scores_rank_fraudulent_invoices_higher(spark, medium_dir, labels):
    assert (
        _area_under_roc(
            collect_by_key(
                learning.learned_anomaly_scores(spark, medium_dir).drop("is_fraud")
            ),
            labels,
        )
        >= 0.75
    )


def test_anomaly_scores_are_finite_and_independent_of_partitioning(spark, odd_dir):
    invoices = read_table(spark, odd_dir, "invoices")
    scores = collect_by_key(compute_anomaly_scores(invoices))
    assert len(scores) == invoices.count() and all(map(isfinite, scores.values()))
    assert collect_by_key(compute_anomaly_scores(invoices.repartition(5))) == scores


def test_segments_are_compact_and_independent_of_partitioning(spark, medium_dir):
    invoices = read_table(spark, medium_dir, "invoices")
    assignments = collect_by_key(segment_businesses(invoices))
    assert collect_by_key(segment_businesses(invoices.repartition(5))) == assignments
    matrix = np.array(list(assignments.values()), dtype=float)
    points, segments = np.log1p(matrix[:, :4]), matrix[:, 4].astype(int)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
    ).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.4 * (points**2).sum()


@pytest.mark.parametrize("kinds", [1, 5])
def test_few_distinct_business_profiles_get_one_segment_each(spark, kinds):
    invoices = create_dataframe(
        spark,
        "invoices",
        [invoice(n, n, None, 10 ** (n % kinds)) for n in range(4 * kinds)],
    )
    assert (
        sorted(rows(segment_businesses(invoices).select("segment")).values())
        == [4] * kinds
    )


def test_forecast_beats_previous_month_baseline(spark, medium_dir):
    issuers = collect_by_key(learning.forecast_issued_totals(spark, medium_dir))
    previous, actual, forecast = np.array(list(issuers.values()), dtype=float).T
    assert np.abs(forecast - actual).sum() <= 0.9 * np.abs(previous - actual).sum()


def test_forecast_examples_cover_every_month_after_first_invoice(spark):
    invoices = create_dataframe(
        spark,
        "invoices",
        [invoice(1, issued="2021-01-15"), invoice(2, issued="2021-02-15")],
    )
    targets = collect_by_key(
        _build_forecast_examples(invoices, date(2024, 1, 1)).select(
            "months_back", "actual_amount"
        )
    )
    assert targets == dict.fromkeys(range(35), 0) | {35: 10}


def test_models_warn_when_not_converged(spark, small_dir, monkeypatch, caplog):
    invoices, reviews = read_tables(spark, small_dir, "invoices", "risk_reviews")
    for module in ("fraud", "segments"):
        monkeypatch.setattr(f"ledgerlake.models.{module}.MAX_ITERATIONS", 1)
    FraudModel.train(invoices, reviews, TRAINING_END)
    segment_businesses(invoices)
    assert "had not converged" in caplog.text and "still moving" in caplog.text


def test_note_classifier_rejects_too_many_categories(spark):
    notes = spark.range(300).select(
        lit("text").alias("body"), col("id").cast("string").alias("category")
    )
    with pytest.raises(ValueError, match="more than 256 categories"):
        classify_notes(notes, notes)


def test_target_month_does_not_leak_into_forecast(spark, odd_dir):
    invoices = read_table(spark, odd_dir, "invoices")
    forecasts = forecast_issued_totals(invoices, "2024-01-01")
    history_only_forecasts = forecast_issued_totals(
        filter_before_date(invoices, "2024-01-01"), "2024-01-01"
    )
    assert rows(forecasts.drop("actual_amount")) == rows(
        history_only_forecasts.drop("actual_amount")
    )
    assert all(isfinite(row[-1]) for row in rows(forecasts))
    totals_sql = """
        SELECT issuer_id, sum(if(strftime(issue_date, '%Y-%m') = '2023-12', amount_usd, 0)),
               sum(if(strftime(issue_date, '%Y-%m') = '2024-01', amount_usd, 0))
        FROM invoices WHERE issuer_id IS NOT NULL GROUP BY 1 HAVING min(issue_date) < '2024-01-01'"""
    assert rows(forecasts.drop("forecast_amount")) == Counter(
        fetch_sql_rows(odd_dir, totals_sql)
    )


def test_note_classifier_holdout_accuracy_meets_threshold_and_is_reported(
    spark, medium_dir, root
):
    predicted = collect_by_key(learning.classify_notes(spark, medium_dir, output=root))
    holdout_sql = f"SELECT note_id, category FROM support_notes WHERE written_at >= '{TRAINING_END}' AND category NOTNULL"
    accuracy = np.mean(
        [
            predicted[note_id] == (False, category)
            for note_id, category in fetch_sql_rows(medium_dir, holdout_sql)
        ]
    )
    assert accuracy >= 0.8
    assert spark.read.parquet(f"{root}/quality").first().accuracy == pytest.approx(
        accuracy
    )


def test_note_classifier_uses_full_body_and_ignores_case(spark):
    # Synthetic notes.
    examples = [
        ("please send a copy", "copy"),
        ("we dispute this", "dispute"),
        ("no label", None),
    ]
    bodies = ["We DISPUTE this", "123 " * 5000 + "dispute", "a Copy", None, ""]
    notes = create_dataframe(
        spark,
        "support_notes",
        [(n, at("2024-01-01"), 1, body, None) for n, body in enumerate(bodies)],
    )
    topics = classify_notes(
        notes, spark.createDataFrame(examples, ["body", "category"])
    )
    predicted = collect_by_key(topics.select("note_id", "predicted_category"))
    assert [predicted[n] for n in range(3)] == ["dispute", "dispute", "copy"]
    assert predicted[3] == predicted[4] is not None

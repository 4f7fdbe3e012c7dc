"""Tests for maximal segment search against brute force and toxicity scoring against held-out labels."""

from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlake.llm import plans
from ledgerlake.llm.segments import ExtremeValueModel, Segment, find_maximal_segments
from ledgerlake.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    collect_records,
    read_records,
)

# Synthetic insults used only in tests.
INSULTS = ["zorkface", "zorkish", "quaxwit"]


def _reference_segments(
    scores: list[int], low: int, high: int
) -> list[tuple[int, int]]:
    """Find the highest-scoring segment, preferring the shortest on ties, then recurse on both sides."""
    spans = [
        (start, end) for start in range(low, high) for end in range(start + 1, high + 1)
    ]
    start, end = max(
        spans,
        key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]),
        default=(0, 0),
    )
    if sum(scores[start:end]) <= 0:
        return []
    return [
        *_reference_segments(scores, low, start),
        (start, end - 1),
        *_reference_segments(scores, end, high),
    ]


@settings(max_examples=400, database=None, deadline=None)
@given(st.lists(st.integers(-4, 4), max_size=24))
def test_maximal_segments_match_brute_force(scores):
    prefix_sums = list(accumulate(scores, initial=0))
    positive_segments = [
        Segment(i, i, prefix_sums[i], prefix_sums[i + 1])
        for i, score in enumerate(scores)
        if score > 0
    ]
    assert [
        segment[:2] for segment in find_maximal_segments(positive_segments)
    ] == _reference_segments(scores, 0, len(scores))


def test_calibration_recovers_known_gumbel_parameters():
    rng = np.random.default_rng(1)
    token_counts = rng.integers(10, 5000, 5000)
    fitted = ExtremeValueModel.fit(
        np.maximum(rng.gumbel(np.log(0.002 * token_counts) / 2.5, 1 / 2.5), 0),
        token_counts,
    )
    assert (fitted.decay, fitted.log_rate) == pytest.approx(
        (2.5, np.log(0.002)), rel=0.05
    )


def test_predicts_held_out_labels(spark, large_dir):
    labels = {row["doc_id"]: row["toxic"] for row in read_records(large_dir, "labels")}
    scored = collect_records(plans.toxicity_scores(spark, large_dir))
    assert all(
        row["held_out"] == (crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in scored
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in scored
    )
    for label, min_recall in ((0, 0.99), (1, 0.95)):
        predictions = [
            row["predicted"]
            for row in scored
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0


@pytest.fixture(scope="module")
def model(spark):
    insults_by_id = {
        doc_id: f" {INSULTS[doc_id % 3]} or zork{generate_text(doc_id, 1).lower()} "
        for doc_id in range(0, 800, 8)
    }
    records = [
        (
            doc_id,
            generate_text(doc_id, 40)
            + insults_by_id.get(doc_id, " ")
            + generate_text(-doc_id, 40),
        )
        for doc_id in range(800)
    ]
    near_duplicates = [
        (doc_id, f"{generate_text('much copied', 150)} quaxwit {doc_id}")
        for doc_id in range(800, 860)
    ]
    labels_df = spark.createDataFrame(
        [
            (doc_id, int(doc_id in insults_by_id or doc_id >= 800))
            for doc_id in range(860)
        ],
        ["doc_id", "label"],
    )
    return train_toxicity_model(documents(spark, records + near_duplicates), labels_df)


def test_reports_offsets_of_all_toxic_passages_in_long_text(spark, model):
    text = f"{generate_text('a', 900)} ZORKFACE, you quaxwit! {generate_text('b', 900)} “Zorkling” zorkish"
    (scored,) = collect_records(score_toxicity(documents(spark, [(1, text)]), model))
    passages = [
        text[passage["start"] : passage["end"]] for passage in scored["passages"]
    ]
    assert (
        passages == ["ZORKFACE, you quaxwit", "“Zorkling” zorkish"]
        and scored["score"] > 0.9
    )


def test_benign_words_from_duplicated_toxic_documents_are_not_flagged(spark, model):
    assert (
        score_toxicity(
            documents(spark, [(1, generate_text("much copied", 150))]), model
        )
        .first()
        .score
        < 0.3
    )


def test_edge_case_documents_are_not_flagged(odd_documents, model):
    scored = collect_records(score_toxicity(odd_documents, model))
    assert len(scored) == len(EDGE_CASE_DOCUMENTS)
    assert all(0 <= row["score"] < 0.3 and row["passages"] == [] for row in scored)


def test_model_trained_on_empty_input_flags_nothing(spark, no_documents):
    model = train_toxicity_model(
        no_documents, spark.createDataFrame([], "doc_id long, label int")
    )
    assert score_toxicity(no_documents, model).collect() == []
    assert (
        score_toxicity(documents(spark, [(1, "zorkface")]), model).first().score < 0.3
    )

"""Tests for the line-level quality model against brute-force enumeration and held-out labels."""

from itertools import pairwise, product
from zlib import crc32

import numpy as np
import pytest

from ledgerlake.llm import plans
from ledgerlake.llm.corpus import read_corpus_table
from ledgerlake.llm.crf import forward_backward
from ledgerlake.llm.quality import (
    filter_quality_documents,
    score_quality,
    train_quality_model,
)
from ledgerlake.llm.training import sample_labelled_documents
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    collect_records,
    read_records,
)
from tests.support import collect_by_key, rows


@pytest.fixture(scope="module")
def model(spark, medium_dir):
    return plans.build_quality_model(
        read_corpus_table(spark, medium_dir, "documents"), medium_dir
    )


def test_forward_backward_matches_brute_force_enumeration():
    scores = np.random.default_rng(0).normal(0, 2, 13)
    offsets = np.array([0, 0, 1, 7, 7, 10, 13, 13])
    switch_cost = 1.3
    marginals = []
    log_partition = 0
    expected_switches = 0
    for start, end in pairwise(offsets):
        labels = np.array(list(product([0, 1], repeat=end - start)))
        switches = np.abs(np.diff(labels)).sum(axis=1)
        weights = np.exp(labels @ scores[start:end] - switch_cost * switches)
        marginals += list(weights @ labels / weights.sum())
        log_partition = log_partition + np.log(weights.sum())
        expected_switches = expected_switches + weights @ switches / weights.sum()
    actual = forward_backward(scores, switch_cost, offsets)
    assert [*actual.marginals, *actual[1:]] == pytest.approx(
        [*marginals, log_partition, expected_switches]
    )


def test_predicts_held_out_labels(spark, medium_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_records(medium_dir, "labels")
    }
    scored = collect_records(plans.quality_scores(spark, medium_dir))
    assert len(scored) == len(read_records(medium_dir, "documents"))
    assert all(
        row["held_out"] == (crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in scored
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in scored
    )
    for label in (0, 1):
        predictions = [
            row["predicted"]
            for row in scored
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_document_score_is_length_weighted_mean_of_line_scores(
    spark, medium_dir, model
):
    high_quality_ids = {
        row["doc_id"] for row in read_records(medium_dir, "labels") if row["quality"]
    }
    texts = [
        row["text"]
        for row in read_records(medium_dir, "documents")
        if row["doc_id"] in high_quality_ids
    ]
    prose_lines = [
        line for text in texts for line in text.split("\n") if len(line) > 300
    ][:6]
    # The low-quality lines are synthetic.
    lines = [
        *prose_lines[:3],
        *(" ".join(word + "###" for word in line.split()) for line in prose_lines[3:]),
    ]
    (scored,) = collect_records(
        score_quality(documents(spark, [(1, "\n\n".join(lines))]), model)
    )
    assert [score > 0.5 for score in scored["line_scores"]] == [True] * 3 + [False] * 3
    lengths = [len(line.replace(" ", "")) for line in lines]
    assert scored["score"] == pytest.approx(
        np.average(scored["line_scores"], weights=lengths)
    )


def test_edge_case_scores_depend_only_on_text(odd_documents, model):
    score_counts = rows(score_quality(odd_documents, model).select("doc_id", "score"))
    assert score_counts.total() == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= score <= 1 for _, score in score_counts
    )
    assert score_counts == rows(
        score_quality(odd_documents.coalesce(1), model).select("doc_id", "score")
    )
    score_by_id = dict(score_counts.keys())
    assert (
        score_by_id[4] == score_by_id[5] == score_by_id[6] == 0
        and score_by_id[1] == score_by_id[3]
    )
    filtered_rows = rows(filter_quality_documents(odd_documents, model, 0.3))
    assert filtered_rows <= rows(odd_documents) and filtered_rows.total() == sum(
        count for (_, score), count in score_counts.items() if score >= 0.3
    )


def test_sampling_respects_limit_and_skips_invalid_or_conflicting_labels(
    spark, odd_documents
):
    label_rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 0),
        (5, 7),
        (7, 1),
        (None, 1),
        (99, 1),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, label int")
    expected = {EDGE_CASE_DOCUMENTS[0][1]: 1, "": 0, EDGE_CASE_DOCUMENTS[8][1]: 1}
    assert (
        collect_by_key(
            sample_labelled_documents(odd_documents, labels_df, 100).select(
                "text", "label"
            )
        )
        == expected
    )
    assert sample_labelled_documents(odd_documents, labels_df, 2).count() == 2


def test_model_trained_on_empty_input_returns_neutral_score(spark, no_documents):
    model = train_quality_model(
        no_documents, spark.createDataFrame([], "doc_id long, label int")
    )
    assert score_quality(no_documents, model).collect() == []
    assert (
        score_quality(documents(spark, [(1, "some words")]), model).first().score == 0.5
    )

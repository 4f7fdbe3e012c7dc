"""Document quality scoring with a conditional random field (CRF) that labels each line good or bad.

A line's label depends on its own features and on the features and labels of the surrounding lines. A document's
score is the length-weighted mean of its lines' probabilities of being good, i.e. the expected fraction of
good text. Scoring runs in a single pass without a shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col

from ledgerlake.llm.corpus import doc_id, sanitized_text
from ledgerlake.llm.crf import LinearChainCRF
from ledgerlake.llm.line_features import FEATURE_NAMES, extract_line_features
from ledgerlake.llm.training import sample_labelled_documents
from ledgerlake.llm.words import bounds_to_range_ids, iter_text_slices
from ledgerlake.workspace import ScratchTable

_LINES_PER_CHAIN = 32


def _extract_batch_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches):
        features, _, bounds = extract_line_features(batch["text"])
        with_counts = batch.drop_columns("text").append_column(
            "lines", pa.array(np.diff(bounds))
        )
        yield with_counts.append_column(
            "features",
            pa.ListArray.from_arrays(bounds * len(FEATURE_NAMES), features.ravel()),
        )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 10_000,
    max_lines: int = 100_000,
) -> LinearChainCRF:
    """Fit the model to ``labels`` (``doc_id``, ``label``; 1 is good).

    Training uses a random sample of whole documents, limited to ``max_documents`` and to ``max_lines`` lines in total.
    Lines inherit their document's label, so no label transitions occur within a document. Documents are therefore
    concatenated and split into equal-length chains, letting the model learn transitions at document boundaries.

    Without valid labels, every line gets a probability of 0.5.
    """
    sample = sample_labelled_documents(documents, labels, max_documents)
    features_df = sample.mapInArrow(
        _extract_batch_features,
        "draw long, label int, lines long, features array<float>",
    )
    with ScratchTable(
        features_df.filter(col("lines") <= max_lines), "labelled-lines"
    ) as table:
        # The unpartitioned window and the broadcast each hold at most max_documents narrow rows.
        running_totals = table.rows.select(
            "draw", F.sum("lines").over(Window.orderBy("draw")).alias("filled")
        )
        within_limit = broadcast(running_totals.filter(col("filled") <= max_lines))
        training_data = (
            table.rows.join(within_limit, "draw", "left_semi").toArrow().sort_by("draw")
        )
    features = (
        training_data["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURE_NAMES))
    )
    line_labels = np.repeat(
        training_data["label"].to_numpy(), training_data["lines"].to_numpy()
    )
    bounds = np.append(np.arange(0, len(features), _LINES_PER_CHAIN), len(features))
    return LinearChainCRF.fit(features, line_labels, bounds)


def _predict_quality(model: LinearChainCRF) -> Column:
    def score_batch(batch: pa.RecordBatch) -> pa.Array:
        features, lengths, bounds = extract_line_features(batch["text"])
        marginals = model.marginals(features, bounds)
        doc_indices = bounds_to_range_ids(bounds)
        good_length, total_length = (
            np.bincount(doc_indices, weights, len(batch))
            for weights in (marginals * lengths, lengths)
        )
        fields = [
            pa.array(good_length / np.maximum(total_length, 1)),
            pa.ListArray.from_arrays(bounds, marginals),
        ]
        return pa.StructArray.from_arrays(fields, ["score", "line_scores"])

    @arrow_udf("score double, line_scores array<double>")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            list(map(score_batch, iter_text_slices([pa.record_batch({"text": texts})])))
        )

    return score_texts(sanitized_text())


def score_quality(documents: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Return each row's ``doc_id``, its ``score`` from 0 to 1, and ``line_scores`` for its non-blank lines.

    Scores depend only on the text, which is not truncated. Null, empty or blank text scores 0. Duplicate rows get the
    same score, null ids are preserved, other columns are ignored, and empty input produces no rows.
    """
    return documents.select(
        doc_id(), _predict_quality(model).alias("assessment")
    ).select("doc_id", "assessment.*")


def filter_quality_documents(
    documents: DataFrame, model: LinearChainCRF, min_score: float
) -> DataFrame:
    """Return the input rows, unchanged, whose ``score_quality`` score is at least ``min_score``."""
    return documents.filter(_predict_quality(model).score >= min_score)

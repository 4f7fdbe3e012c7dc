"""Toxic passage detection using maximal-scoring segments of token log-odds.

Each token's score is its log-odds minus a constant drift, so the cumulative score decreases over clean text and
increases over toxic passages. A single linear scan finds all maximal segments. An extreme-value model estimates the
probability that a clean text of the same length contains a segment scoring at least as high, so long texts are not
penalised and short passages are not diluted by the surrounding text. Passage surprisals are summed into a
document-level evidence score, which a logistic calibration curve maps to a probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import log, log1p
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    exp,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    transform,
    xxhash64,
)

from ledgerlake.llm.corpus import WORD_PATTERN, doc_id, sanitized_text
from ledgerlake.llm.lexicon import ALL_FOLDS, NUM_FOLDS, Lexicon, Tokens, learn_lexicon
from ledgerlake.llm.segments import ExtremeValueModel, Segment, find_maximal_segments
from ledgerlake.llm.training import sample_labelled_documents, minimize, sigmoid
from ledgerlake.llm.words import lengths_to_bounds, iter_text_slices
from ledgerlake.workspace import ScratchTable

_SEGMENTS_SCHEMA = (
    "tokens long, segments array<struct<start int, end int, score double>>"
)
_SHINGLE_WORDS, _SKETCHES = 5, 3
_REGULARISATION = 0.01
# Scores are quantised to multiples of this, so cumulative sums are exact and independent of earlier texts in the batch.
_RESOLUTION = 2.0**-12


@dataclass(frozen=True)
class CalibrationCurve:
    """Logistic mapping from evidence to toxicity probability, with a ``floor`` for toxicity the scan cannot detect."""

    slope: float
    intercept: float
    floor: float

    @classmethod
    def fit(cls, evidence: np.ndarray, labels: np.ndarray, min_evidence: float) -> Self:
        """Fit the curve. Toxic examples below ``min_evidence`` only set the floor, so they do not flatten the slope.

        One clean and one toxic pseudo-observation keep the fit well defined.
        """
        is_low_evidence = evidence < min_evidence
        is_false_negative = is_low_evidence & (labels == 1)
        train_evidence = np.append(evidence[~is_false_negative], [0, 2 * min_evidence])
        inputs = np.column_stack([train_evidence, np.ones(len(train_evidence))])
        targets = np.append(labels[~is_false_negative], [0, 1])

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            log_odds = inputs @ weights
            loss = (
                np.logaddexp(0, log_odds).sum()
                - targets @ log_odds
                + _REGULARISATION * (weights @ weights) / 2
            )
            return (
                loss,
                (sigmoid(log_odds) - targets) @ inputs + _REGULARISATION * weights,
            )

        slope, intercept = minimize(objective, np.zeros(2), tolerance=1e-9).tolist()
        return cls(
            slope,
            intercept,
            float(is_false_negative.sum() / (is_low_evidence.sum() + 1)),
        )

    def probability(self, evidence: Column) -> Column:
        """Return the calibrated toxicity probability for ``evidence``."""
        return self.floor + (1 - self.floor) / (
            1 + exp(-self.slope * evidence - self.intercept)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A trained lexicon with its per-token drift and its segment-level and document-level calibration."""

    lexicon: Lexicon
    drift: float
    chance: ExtremeValueModel
    significance: float
    curve: CalibrationCurve


def _find_segments(tokens: Tokens, scores: np.ndarray) -> pa.Array:
    """Return the maximal segments of each text, with offsets in code points."""
    prefix_sums = np.concatenate([[0], np.cumsum(scores)])
    positive_idx = np.flatnonzero(scores > 0)
    candidates = list(
        map(
            Segment,
            positive_idx.tolist(),
            positive_idx.tolist(),
            prefix_sums[positive_idx].tolist(),
            prefix_sums[positive_idx + 1].tolist(),
        )
    )
    bounds = np.searchsorted(positive_idx, tokens.words.bounds)
    segments_by_text = [
        find_maximal_segments(candidates[low:high]) for low, high in pairwise(bounds)
    ]
    first, last = (
        np.array(
            [
                segment[:2]
                for text_segments in segments_by_text
                for segment in text_segments
            ],
            np.int64,
        )
        .reshape(-1, 2)
        .T
    )
    byte_offsets = np.stack([tokens.words.starts[first], tokens.words.ends[last]])
    start, end = tokens.texts.character_offsets(
        tokens.text_of_token[first], byte_offsets
    )
    segments = pa.StructArray.from_arrays(
        [start, end, prefix_sums[last + 1] - prefix_sums[first]],
        ["start", "end", "score"],
    )
    return pa.ListArray.from_arrays(
        lengths_to_bounds(
            np.array([len(text_segments) for text_segments in segments_by_text])
        ),
        segments,
    )


def _scan_documents(
    df: DataFrame, passthrough_column: str, lexicon: Lexicon, drift: float
) -> DataFrame:
    """Scan each ``text`` with its ``fold`` held out, returning the integer ``passthrough_column``, ``tokens`` and ``segments``."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            tokens = Tokens(batch["text"])
            log_odds = lexicon.score(tokens, batch["fold"].to_numpy())
            # Consecutive repeats of a word add no evidence.
            log_odds[1:][
                (np.diff(tokens.words.ids) == 0) & (np.diff(tokens.text_of_token) == 0)
            ] = 0
            segments = _find_segments(
                tokens, np.round((log_odds - drift) / _RESOLUTION) * _RESOLUTION
            )
            token_counts = np.diff(tokens.words.bounds)
            yield pa.record_batch(
                {
                    passthrough_column: batch[passthrough_column],
                    "tokens": token_counts,
                    "segments": segments,
                }
            )

    return df.select(col(passthrough_column).cast("long"), "text", "fold").mapInArrow(
        scan_batches, f"{passthrough_column} long, {_SEGMENTS_SCHEMA}"
    )


def _compute_evidence(null_model: ExtremeValueModel, significance: float) -> Column:
    """Return log1p of the total surprisal of significant segments, or of the maximum surprisal if none is significant.

    Segments are deduplicated by score, since equal scores almost always indicate repeated text.
    """
    surprisals = transform(
        array_distinct("segments.score"),
        lambda score: null_model.surprise(score, col("tokens")),
    )
    significant = F.filter(
        surprisals, lambda surprisal: surprisal >= -log(significance)
    )
    return F.log1p(
        greatest(
            aggregate(significant, lit(0.0), lambda acc, x: acc + x),
            array_max(surprisals),
        )
    )


def _deduplicate_by_minhash(sample: DataFrame) -> DataFrame:
    """Return one ``draw`` per group of texts sharing a label and a MinHash, so near-duplicates count roughly once."""
    words = explode(array(regexp_extract_all("text", lit(WORD_PATTERN), 0)))
    starts = sequence(lit(1), greatest(size("words") - _SHINGLE_WORDS + 1, lit(1)))
    shingles = transform(
        starts, lambda start: xxhash64(F.slice("words", start, _SHINGLE_WORDS))
    )

    def min_hash(seed: int) -> Column:
        return array_min(
            transform("shingles", lambda shingle: xxhash64(shingle, lit(seed)))
        )

    sketches = {f"sketch_{seed}": min_hash(seed) for seed in range(_SKETCHES)}
    shingled = sample.withColumn("words", words).withColumn(
        "shingles", explode(array(shingles))
    )
    deduplicated = shingled.withColumns(sketches).select("draw", "label", *sketches)
    for name in sketches:
        other_sketches = [
            min_by(other, "draw").alias(other) for other in sketches if other != name
        ]
        deduplicated = deduplicated.groupBy("label", name).agg(
            F.min("draw").alias("draw"), *other_sketches
        )
    return deduplicated.select("draw")


def _collect_sorted_columns(sample: DataFrame) -> list[np.ndarray]:
    """Collect a bounded sample as one array per column, sorted so that row order is independent of partitioning."""
    table = sample.toArrow().sort_by([(name, "ascending") for name in sample.columns])
    return [column.to_numpy() for column in table.columns]


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 40_000,
    max_terms: int = 100_000,
    prior_strength: float = 10.0,
    drift: float = 1.0,
    significance: float = 0.01,
) -> ToxicityModel:
    """Fit the model to ``labels`` (``doc_id``, ``label``; 1 is toxic) on a sample of at most ``max_documents``.

    The lexicon has at most ``max_terms`` entries. Calibration uses out-of-fold scores: each sampled text is scanned
    with a lexicon learned from the other folds, to simulate unseen data. A passage is significant if its p-value,
    relative to clean texts of the same length as its document, is at most ``significance``.

    Without toxic examples the lexicon is empty, and every text gets the same low score.
    """
    with (
        ScratchTable(
            sample_labelled_documents(documents, labels, max_documents),
            "labelled-texts",
        ) as texts,
        ScratchTable(_deduplicate_by_minhash(texts.rows), "families") as deduplicated,
    ):
        # Safe to broadcast: the deduplicated table has at most max_documents rows.
        sample = texts.rows.join(broadcast(deduplicated.rows), "draw").withColumn(
            "fold", pmod("draw", lit(NUM_FOLDS))
        )
        lexicon = learn_lexicon(
            sample,
            prior_strength=prior_strength,
            min_log_odds=drift,
            max_terms=max_terms,
        )
        with ScratchTable(
            _scan_documents(sample, "label", lexicon, drift), "segments"
        ) as scanned:
            max_score = coalesce(array_max("segments.score"), lit(0.0))
            clean_stats = _collect_sorted_columns(
                scanned.rows.filter(col("label") == 0).select(
                    max_score.alias("best"), "tokens"
                )
            )
            null_model = ExtremeValueModel.fit(*clean_stats)
            examples = _collect_sorted_columns(
                scanned.rows.select(
                    _compute_evidence(null_model, significance).alias("evidence"),
                    "label",
                )
            )
    return ToxicityModel(
        lexicon,
        drift,
        null_model,
        significance,
        CalibrationCurve.fit(*examples, log1p(-log(significance))),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a toxicity ``score`` from 0 to 1 and all significant ``passages`` for each row.

    Each passage has ``start`` and ``end`` (zero-based code point offsets), ``score`` and ``p_value``. Scoring uses only
    the text, which is scanned in full in a single pass with no shuffle. Null or empty texts have no passages and get
    the zero-evidence score. Duplicate rows get identical scores, null ids are preserved, other columns are ignored,
    and empty input returns no rows.
    """
    texts = documents.select(doc_id(), sanitized_text(), lit(ALL_FOLDS).alias("fold"))
    scanned = _scan_documents(texts, "doc_id", model.lexicon, model.drift)
    score = model.curve.probability(_compute_evidence(model.chance, model.significance))

    def with_p_value(segment: Column) -> Column:
        return segment.withField(
            "p_value", exp(-model.chance.surprise(segment.score, col("tokens")))
        )

    passages = F.filter(
        transform("segments", with_p_value),
        lambda passage: passage.p_value <= model.significance,
    )
    return scanned.select(
        "doc_id", least(score, lit(1.0)).alias("score"), passages.alias("passages")
    )

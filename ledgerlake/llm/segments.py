"""Find high-scoring segments of a sequence and estimate their statistical significance."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, expm1, greatest, lit, log, when

_DECAY_GRID = np.geomspace(0.05, 50, 400)


class Segment(NamedTuple):
    """Positions ``first`` to ``last``, with the cumulative score before (``low``) and after (``high``) them."""

    first: int
    last: int
    low: float
    high: float


def find_maximal_segments(candidates: Iterable[Segment]) -> list[Segment]:
    """Find all maximal-scoring segments in linear time, given one candidate segment per positive score.

    See Ruzzo and Tompa, "A linear time algorithm for finding all maximal scoring subsequences", 1999.
    """
    segments: list[Segment] = []
    # For each segment, the index of the nearest preceding segment with a lower starting cumulative score.
    predecessors: list[int] = []
    for segment in candidates:
        index = len(segments) - 1
        while True:
            while index >= 0 and segments[index].low >= segment.low:
                index = predecessors[index]
            if index < 0 or segments[index].high >= segment.high:
                break
            segment = Segment(
                segments[index].first, segment.last, segments[index].low, segment.high
            )
            merge_start, index = index, predecessors[index]
            del segments[merge_start:], predecessors[merge_start:]
        segments.append(segment)
        predecessors.append(index)
    return segments


@dataclass(frozen=True)
class ExtremeValueModel:
    """Null model that expects ``exp(log_rate) * n * exp(-decay * s)`` segments scoring at least s in n tokens.

    The maximum segment score therefore follows a Gumbel distribution (Karlin and Altschul, 1990).
    """

    decay: float
    log_rate: float

    @classmethod
    def fit(cls, max_scores: np.ndarray, token_counts: np.ndarray) -> Self:
        """Estimate the most likely parameters from the ``max_scores`` of baseline texts; 0 means no segment.

        A pseudo-observation with score 1 keeps the fit defined when no text has a segment.
        """
        max_scores, token_counts = np.append(max_scores, 1.0), np.append(
            np.maximum(token_counts, 1), 1
        )
        num_observed = np.count_nonzero(max_scores)
        log_exposure = np.array(
            [
                np.log(token_counts @ np.exp(-decay * max_scores))
                for decay in _DECAY_GRID
            ]
        )
        # The last term is a weak prior favouring a decay of 1, the value for true log-odds scores.
        log_posterior = (
            num_observed * (np.log(_DECAY_GRID) - log_exposure)
            - _DECAY_GRID * max_scores.sum()
            + 2 * (np.log(_DECAY_GRID) - _DECAY_GRID)
        )
        best_index = log_posterior.argmax()
        return cls(
            float(_DECAY_GRID[best_index]),
            float(np.log(num_observed) - log_exposure[best_index]),
        )

    def surprise(self, score: Column, token_count: Column) -> Column:
        """Return the negative log probability that a baseline text of this length has a segment reaching ``score``."""
        log_expected = (
            self.log_rate + log(greatest(token_count, lit(1))) - self.decay * score
        )
        return when(log_expected < -30, -log_expected).otherwise(
            F.abs(log(-expm1(-exp(log_expected))))
        )

"""Token log-odds of toxic versus clean text, smoothed with Dirichlet priors.

A token's prior is the posterior of its stem, and a stem's prior is the corpus-wide toxicity rate. A rare or unseen
form of a known insult therefore scores like its stem, while a harmless word with the same prefix gets its own score.
Each word is counted once per document, so a single repetitive text cannot make it toxic, and once per stem, so a
single frequent insult cannot inflate the scores of all words that share its prefix.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    lit,
    log,
    substring,
    transform,
    try_divide,
    when,
)

from ledgerlake.llm.words import (
    TextBuffer,
    build_byte_table,
    bounds_to_range_ids,
    iter_text_slices,
)
from ledgerlake.workspace import ScratchTable, materialize

NUM_FOLDS = 5
ALL_FOLDS = NUM_FOLDS
STEM_LENGTH = 4

_TOKEN_BYTES = build_byte_table(lambda byte: byte >= 0x80 or chr(byte).isalnum())
# Non-ASCII punctuation and whitespace to trim from tokens.
_UNICODE_PUNCTUATION = "\N{NO-BREAK SPACE}¡«»¿–—‘’‚“”„…、。，！？"
# Suffix that distinguishes stems from words; it cannot occur in a token.
_STEM_MARKER = "*"


class Tokens:
    """Alphanumeric tokens of a batch of texts. ``terms`` and ``stems`` are aligned with ``words.vocabulary``."""

    def __init__(self, column: pa.Array):
        self.texts = TextBuffer(column)
        self.words = self.texts.words(_TOKEN_BYTES)
        self.text_of_token = bounds_to_range_ids(self.words.bounds)
        self.terms = pc.utf8_lower(
            pc.utf8_trim(self.words.vocabulary, _UNICODE_PUNCTUATION)
        ).cast(pa.string())
        self.stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(self.terms, 0, STEM_LENGTH), _STEM_MARKER, ""
        )


@dataclass(frozen=True)
class Lexicon:
    """Term scores: ``log_odds[i, f]`` scores ``terms[i]`` with fold ``f`` held out; ``ALL_FOLDS`` uses all data."""

    terms: pa.Array
    log_odds: np.ndarray

    def score(self, tokens: Tokens, folds: np.ndarray) -> np.ndarray:
        """Return each token's log-odds, falling back to its stem's, then 0. ``folds`` selects each text's column."""
        term_indices = pc.index_in(
            pa.concat_arrays([tokens.terms, tokens.stems]), self.terms
        )
        rows = pc.coalesce(
            term_indices[: len(tokens.terms)], term_indices[len(tokens.terms) :], -1
        ).to_numpy()[tokens.words.ids]
        matched = np.flatnonzero(rows >= 0)
        scores = np.zeros(len(rows))
        scores[matched] = self.log_odds[
            rows[matched], folds[tokens.text_of_token[matched]]
        ]
        return scores


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield total and toxic document counts by term and fold for each batch slice."""
    for batch in iter_text_slices(batches):
        tokens = Tokens(batch["text"])
        labels = batch["label"].to_numpy()
        folds = batch["fold"].to_numpy()
        encoded_terms = tokens.terms.dictionary_encode()
        token_term_ids = encoded_terms.indices.to_numpy().astype(np.int64)[
            tokens.words.ids
        ]
        pair_keys = np.sort(token_term_ids * len(batch) + tokens.text_of_token)
        term_ids, text_ids = np.divmod(
            pair_keys[np.diff(pair_keys, prepend=-1) > 0], len(batch)
        )
        term_fold_keys = term_ids * NUM_FOLDS + folds[text_ids]
        doc_counts = np.bincount(term_fold_keys)
        toxic_counts = np.bincount(term_fold_keys, labels[text_ids]).astype(np.int64)
        observed_keys = np.flatnonzero(doc_counts)
        counts = {
            "fold": observed_keys % NUM_FOLDS,
            "documents": doc_counts[observed_keys],
            "toxic": toxic_counts[observed_keys],
        }
        yield pa.record_batch(
            {
                "term": encoded_terms.dictionary.take(observed_keys // NUM_FOLDS),
                **counts,
            }
        )


def _out_of_fold_counts(count_col: str) -> Column:
    sums = [
        F.sum(when(col("fold") != fold, col(count_col)).otherwise(0))
        for fold in range(NUM_FOLDS + 1)
    ]
    return array(*sums).alias(count_col)


def learn_lexicon(
    sample: DataFrame, *, prior_strength: float, min_log_odds: float, max_terms: int
) -> Lexicon:
    """Learn a lexicon from a sample with ``text``, ``label`` and ``fold`` columns.

    Includes the stems and words whose log-odds exceed ``min_log_odds``, plus all words with those stems, limited to
    the ``max_terms`` most frequent.
    """
    partial_counts = sample.mapInArrow(
        _count_terms, "term string, fold long, documents long, toxic long"
    )
    term_counts = partial_counts.groupBy("term").agg(
        _out_of_fold_counts("documents"), _out_of_fold_counts("toxic")
    )
    term = col("term")
    doc_counts = col("documents")
    toxic_counts = col("toxic")
    totals = {
        "documents": F.sum(doc_counts[ALL_FOLDS]),
        "toxic": F.sum(toxic_counts[ALL_FOLDS]),
    }
    with ScratchTable(term_counts, "term-counts", **totals) as counts:
        base_rate = ((counts["toxic"] or 0) + 1) / ((counts["documents"] or 0) + 2)

        def compute_posterior(prior: Column, fold: Column) -> Column:
            """Return a term's toxicity rate, smoothed towards ``prior`` with ``prior_strength`` pseudo-counts."""
            return (toxic_counts[fold] + prior_strength * prior) / (
                doc_counts[fold] + prior_strength
            )

        def compute_log_odds(rate: Column) -> Column:
            return log(rate / (1 - rate) * ((1 - base_rate) / base_rate))

        words = counts.rows.withColumn(
            "stem", concat(substring(term, 1, STEM_LENGTH), lit(_STEM_MARKER))
        )
        word_rates = [
            try_divide(toxic_counts[fold], doc_counts[fold])
            for fold in range(NUM_FOLDS + 1)
        ]
        stems = words.groupBy("stem").agg(
            array(*map(count, word_rates)).alias("documents"),
            array(
                *(coalesce(F.round(F.sum(rate), 6), lit(0)) for rate in word_rates)
            ).alias("toxic"),
        )
        prior = transform(
            array_repeat(lit(base_rate), NUM_FOLDS + 1), compute_posterior
        )
        # Common stems skew the join, and Spark only splits skewed partitions if it does not directly follow the aggregation.
        stems = materialize(stems.withColumn("prior", prior), "stems")
        words = words.join(stems.select("stem", "prior"), "stem").withColumn(
            "shares", transform("prior", compute_posterior)
        )
        terms = words.unionByName(
            stems.withColumns({"term": col("stem"), "shares": col("prior")})
        )
        candidate_terms = terms.filter(
            compute_log_odds(array_max(concat("shares", "prior"))) > min_log_odds
        )
        top_terms = candidate_terms.orderBy(doc_counts[ALL_FOLDS].desc(), term).limit(
            max_terms
        )
        lexicon_table = top_terms.select(
            term, transform("shares", compute_log_odds).alias("log_odds")
        ).toArrow()
    log_odds = (
        lexicon_table["log_odds"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_FOLDS + 1)
    )
    return Lexicon(lexicon_table["term"].combine_chunks().cast(pa.string()), log_odds)

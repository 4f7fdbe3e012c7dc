"""Document quality rules with host-level blocking, implemented entirely as SQL expressions.

If most of a host's pages fail the rules, even its passing pages are suspect. Each host's failure rate is shrunk
towards the mean across hosts using a fitted beta prior, so two failures out of two pages do not block a host but
two thousand do. Text metrics are computed map-side; only a few numbers per document are shuffled.
"""

from collections.abc import Mapping
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrays_zip,
    avg,
    coalesce,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    trim,
    try_parse_url,
    var_pop,
    when,
)

from ledgerlake.functions.rows import (
    explode_variants,
    concat_matching_names,
    build_struct,
)
from ledgerlake.llm.corpus import WORD_PATTERN, doc_id, sanitized_text
from ledgerlake.workspace import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 3
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Keep the prior at least as strong as a uniform prior, but weak enough for a large host to outweigh it.
MIN_PRIOR_DOCUMENTS = 2.0
MAX_PRIOR_DOCUMENTS = 1000.0

_WINDOW_FIELDS = [f"word_{shift}" for shift in range(WINDOW_WORDS)]


class BetaPrior(NamedTuple):
    """A beta prior on host failure rates, parameterized by its mean and its strength as a document pseudo-count."""

    mean: float
    strength: float


def base_rules() -> dict[str, Column]:
    """Return the failure conditions that reject a document outright."""
    return {
        "too_short": col("n_words") < 50,
        "repetitive": 100 * col("n_repeat_words") > 50 * col("n_words"),
    }


def warning_rules() -> dict[str, Column]:
    """Return the failure conditions that only count towards the host's failure rate."""
    return {
        "symbols": 10 * col("n_symbols") > col("n_words"),
        "word_length": ~col("word_chars").between(
            3 * col("n_words"), 10 * col("n_words")
        ),
        "repeated_lines": 10 * col("n_dup_lines") > 3 * col("n_lines"),
    }


def extract_host(url: Column) -> Column:
    """Extract a URL's lowercase host without a leading ``www.``, or null if it has no host."""
    return regexp_replace(
        lower(try_parse_url(trim(url), lit("HOST"))), r"^www\.|\.$", ""
    )


def _build_sorted_ngrams(words: Column) -> Column:
    """Build all n-grams of ``WINDOW_WORDS`` words with their positions, sorted so that duplicates are adjacent."""
    count = size(words) - WINDOW_WORDS + 1
    shifted = [
        F.slice(words, shift + 1, count).alias(name)
        for shift, name in enumerate(_WINDOW_FIELDS)
    ]
    return when(
        count > 1,
        sort_array(arrays_zip(*shifted, sequence(lit(1), count).alias("position"))),
    )


def _count_repeated_words(ngrams: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once."""

    def ngrams_equal(left: Column, right: Column) -> Column:
        return reduce(
            and_, (left[name] == right[name] for name in reversed(_WINDOW_FIELDS))
        )

    def is_duplicate(ngram: Column, index: Column) -> Column:
        return ngrams_equal(ngram, get(ngrams, index - 1)) | ngrams_equal(
            ngram, get(ngrams, index + 1)
        )

    def add_coverage(acc: Column, position: Column) -> Column:
        return build_struct(
            words=acc.words + least(lit(WINDOW_WORDS), position - acc.previous),
            previous=position,
        )

    positions = sort_array(F.filter(ngrams, is_duplicate).position)
    coverage = aggregate(
        positions, build_struct(words=lit(0), previous=lit(-WINDOW_WORDS)), add_coverage
    )
    return coalesce(coverage.words, lit(0))


def compute_document_metrics(documents: DataFrame, host: Column) -> DataFrame:
    """Return ``doc_id``, ``host`` and the following counts over each row's full text, all 0 for null text.

    ``n_words`` and ``word_chars``: tokens delimited by ASCII whitespace, and their total length in code points.
    ``n_symbols``: characters matching ``SYMBOL_PATTERN``.
    ``n_lines`` and ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
    ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    """
    normalized = documents.select(
        doc_id(), host.cast("string").alias("host"), sanitized_text()
    )
    token_exprs = {
        "words": regexp_extract_all("text", lit(WORD_PATTERN), 0),
        "lines": F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
        "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
    }
    count_exprs = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": col("n_symbols"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
    }
    # Generators prevent the optimizer from inlining the array expressions into the lambdas that read them.
    tokenized = normalized.select("doc_id", "host", explode_variants([token_exprs]))
    counts = tokenized.select(
        "doc_id",
        "host",
        explode_variants(
            [{**count_exprs, "windows": _build_sorted_ngrams(col("words"))}]
        ),
    )
    metrics = counts.withColumn("n_repeat_words", _count_repeated_words(col("windows")))
    return metrics.select(
        "doc_id",
        "host",
        *(col(name).cast("long") for name in (*METRIC_COLUMNS, "n_lines")),
    )


def fit_beta_prior(host_stats: DataFrame) -> BetaPrior:
    """Fit a beta prior to per-host ``documents`` and ``failures`` counts by the method of moments.

    Only between-host variance in excess of sampling noise is used. Hosts are weighted equally regardless of size, so
    one very large host cannot dominate the prior.
    """
    rate = col("failures") / col("documents")
    mean, variance, noise = host_stats.agg(
        avg(rate), var_pop(rate), avg(1 / col("documents"))
    ).first()
    if mean is None or not 0 < mean < 1 or noise >= 1:
        return BetaPrior(mean or 0.0, MAX_PRIOR_DOCUMENTS)
    correlation = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
    strength = 1 / correlation - 1 if correlation > 0 else MAX_PRIOR_DOCUMENTS
    return BetaPrior(mean, min(max(strength, MIN_PRIOR_DOCUMENTS), MAX_PRIOR_DOCUMENTS))


def apply_host_rules(
    documents: DataFrame,
    host: Column,
    *,
    max_failure_rate: float = 0.5,
    base: Mapping[str, Column] | None = None,
    warnings: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the output of ``compute_document_metrics`` with document-level and host-level rule results.

    ``base`` and ``warnings`` map rule names to failure conditions on the metrics; ``failed_rules`` lists the matches.
    A document that fails any rule counts as a failure for its host. ``host_blocked`` is true when the smoothed
    ``host_failure_rate`` exceeds ``max_failure_rate``. A document is ``kept`` unless ``base_failed`` or
    ``host_blocked`` is true.

    Documents with a null host have a null rate and are evaluated individually. Duplicate rows are counted separately,
    null ids are preserved, other columns are ignored, and empty input yields no rows.
    """
    base = base_rules() if base is None else base
    warnings = warning_rules() if warnings is None else warnings
    failure_cols = {
        "base_failed": concat_matching_names(base).isNotNull(),
        "failed_rules": concat_matching_names({**base, **warnings}),
    }
    evaluated = materialize(
        compute_document_metrics(documents, host), "measures"
    ).withColumns(failure_cols)

    count_aggs = F.count("*").alias("documents"), F.count("failed_rules").alias(
        "failures"
    )
    host_stats = materialize(
        evaluated.filter(col("host").isNotNull()).groupBy("host").agg(*count_aggs),
        "hosts",
    )
    prior = fit_beta_prior(host_stats)
    smoothed_rate = (col("failures") + prior.mean * prior.strength) / (
        col("documents") + prior.strength
    )
    with_rates = evaluated.join(
        host_stats.select("host", F.round(smoothed_rate, 9).alias("host_failure_rate")),
        "host",
        "left",
    )
    is_blocked = coalesce(col("host_failure_rate") > max_failure_rate, lit(False))
    return with_rates.withColumns(
        {"host_blocked": is_blocked, "kept": ~col("base_failed") & ~is_blocked}
    )

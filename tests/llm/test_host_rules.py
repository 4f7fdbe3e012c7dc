"""Tests for document quality metrics and host-level filtering."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from ledgerlake.llm import plans
from ledgerlake.llm.host_rules import (
    METRIC_COLUMNS,
    apply_host_rules,
    fit_beta_prior,
    extract_host,
    compute_document_metrics,
)
from ledgerlake.llm.plans_sql import HOST_VERDICTS_SQL
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_matches_sql, collect_by_key, rows


def _measures(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_implementation(spark):
    rng, parts = Random(0), ["a", "b", "é🙂", "<#", " ", " ", " ", "\n", "\r\n", " "]
    corpus = EDGE_CASE_DOCUMENTS + [
        (n, "".join(rng.choices(parts, k=n % 70)), "web") for n in range(100, 500)
    ]
    metrics = compute_document_metrics(
        with_conflicting_columns(documents(spark, corpus)), col("source")
    )
    assert rows(metrics.select("doc_id", *METRIC_COLUMNS)) == Counter(
        (n, *_measures(text)) for n, text, _ in corpus
    )
    assert not uses_python_udf(metrics)


def test_host_verdicts_match_sql(spark, medium_dir):
    assert_matches_sql(
        plans.host_verdicts(spark, medium_dir),
        medium_dir,
        HOST_VERDICTS_SQL,
        min_rows=1,
    )


def test_blocks_low_quality_host_only_with_enough_samples(spark):
    host_counts = {f"site {n}": (2 + n % 3, 27) for n in range(20)} | {
        "spam": (80, 20),
        "new": (2, 1),
        None: (50, 1),
    }
    spam, clean = ["Buy now"], [generate_text(0, 80)]
    texts = [
        (text, host)
        for host, (bad, good) in host_counts.items()
        for text in spam * bad + clean * good
    ]
    result = apply_host_rules(
        documents(spark, [(n, *row) for n, row in enumerate(texts)]), col("source")
    )
    expected = {host: good for host, (_, good) in host_counts.items() if host != "spam"}
    assert collect_by_key(result.filter("kept").groupBy("host").count()) == expected


def test_base_rule_threshold_boundaries(spark):
    def make_text(num_unique: int, num_repeated: int) -> str:
        return " ".join(
            [f"word{n}" for n in range(num_unique)] + ["again"] * num_repeated
        )

    corpus = documents(
        spark,
        list(
            enumerate(
                [
                    make_text(49, 0),
                    make_text(50, 0),
                    make_text(30, 30),
                    make_text(30, 31),
                ]
            )
        ),
    )
    assert collect_by_key(
        apply_host_rules(corpus, col("source")).select("doc_id", "kept")
    ) == {0: 0, 1: 1, 2: 1, 3: 0}


def test_fit_beta_prior_recovers_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 80, 4000)
    host_counts = zip(
        sizes.tolist(), rng.binomial(sizes, rng.beta(3, 9, 4000)).tolist()
    )
    hosts = spark.createDataFrame(host_counts, ["documents", "failures"])
    assert fit_beta_prior(hosts) == pytest.approx((0.25, 12), rel=0.2)


def test_extracts_host_from_url(spark):
    expected = {
        "https://WWW.Example.org:81/a?b": "example.org",
        " http://blog.example.org.": "blog.example.org",
    }
    expected |= dict.fromkeys(["not a url", "", None])
    urls = spark.createDataFrame([(url,) for url in expected], "url string")
    assert collect_by_key(urls.select("url", extract_host(col("url")))) == expected


def test_host_rules_handle_edge_cases_and_empty_input(odd_documents, no_documents):
    assert apply_host_rules(odd_documents, col("source")).filter(
        "kept IS NOT NULL"
    ).count() == len(EDGE_CASE_DOCUMENTS)
    assert apply_host_rules(no_documents, col("source")).collect() == []

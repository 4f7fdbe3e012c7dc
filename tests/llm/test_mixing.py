"""Tests for data mixture targets, quotas and sharding."""

from collections import Counter, defaultdict
from itertools import cycle, groupby
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledgerlake.llm import hypergeometric, plans
from ledgerlake.llm.mixing import Mixture, assign_cyclic_weights
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    collect_records,
    uses_python_udf,
    read_records,
    words_of,
)
from tests.support import collect_by_key, rows


def _expected_targets(sizes: Counter) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)),
            cycle(plans.SOURCE_WEIGHTS),
        )
    )
    capped = {}
    while True:
        remaining, uncapped_weight = 1.5 * sizes.total() - sum(capped.values()), sum(
            weights[s] for s in sizes - capped.keys()
        )
        shares = {
            source: remaining * weights[source] / uncapped_weight
            for source in sizes - capped.keys()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source, share in shares.items()
            if share > 2 * sizes[source]
        }
        if not newly_capped:
            return shares | capped
        capped |= newly_capped


def _check_report(report: list[dict], corpus: list[tuple]) -> None:
    expected = Counter((n, source, len(words_of(text))) for n, text, source in corpus)
    assert (
        Counter((row["doc_id"], row["source"], row["size"]) for row in report)
        == expected
    )
    by_source = defaultdict(list)
    for row in report:
        by_source[row["source"]].append(row)
    sizes = Counter(
        {
            source: sum(row["size"] for row in source_rows)
            for source, source_rows in by_source.items()
        }
    )
    for source, target in _expected_targets(sizes).items():
        source_rows = by_source[source]
        assert all(
            row["target"] == pytest.approx(target)
            and row["source_size"] == sizes[source]
            for row in source_rows
        )
        assert all(
            row["taken"] in (0, row["size"], 2 * row["size"]) for row in source_rows
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2 + 1e-6
        )


def test_each_source_is_within_half_a_document_of_target(spark, medium_dir):
    corpus = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_records(medium_dir, "documents")
    ]
    mix = plans.source_mix(spark, medium_dir)
    _check_report(collect_records(mix), corpus)
    assert not uses_python_udf(mix)


def test_source_meets_target_despite_long_document_at_cutoff(spark):
    lengths = [3000, 0, *range(1, 31), *range(40, 100, 2)]
    texts = [
        (str(source), "word " * length) for source in range(12) for length in lengths
    ]
    corpus = documents(
        spark, [(n, text, source) for n, (source, text) in enumerate(texts)]
    )
    weights = spark.createDataFrame(
        [(str(source), 3.0 + source) for source in range(12)], ["source", "weight"]
    )
    report = Mixture(corpus, weights, block_words=100).report()
    assert report.filter("size = 0 AND copies > 0").isEmpty()
    target_error = F.abs(F.sum("taken") - F.max("target"))
    copies_range = F.max("copies") - F.min("copies")
    source_stats = collect_by_key(
        report.filter("size > 0").groupBy("source").agg(target_error, copies_range)
    )
    assert len(source_stats) == 12 and all(
        copies_range <= 1 for _, copies_range in source_stats.values()
    )

    short_total = sum(lengths[1:])
    for source, target in collect_by_key(
        report.select("source", "target").distinct()
    ).items():
        remainder = target % sum(lengths)
        # No subset of documents has a size between the total of the short documents and the length of the long one.
        assert (
            source_stats[source][0]
            <= (
                remainder - short_total if short_total < remainder < lengths[0] else 0.5
            )
            + 1e-6
        )


def test_edge_case_mixture_matches_report_and_preserves_columns(
    odd_documents, tiny_slices
):
    mixture = plans.build_training_mixture(odd_documents)
    report = collect_records(mixture.report())
    mixed = mixture.documents()
    _check_report(report, EDGE_CASE_DOCUMENTS)
    assert (
        mixed.columns == odd_documents.columns
        and rows(mixed).keys() <= rows(odd_documents).keys()
    )
    copies = Counter(
        (row["doc_id"], row["source"]) for row in report for _ in range(row["copies"])
    )
    assert rows(mixed.select("doc_id", "source")) == copies


def test_shards_are_balanced_shuffled_and_independent_of_partitioning(
    spark, tiny_slices
):
    corpus = documents(
        spark,
        [
            (n, generate_text(n, 10), "hot" if n % 3 else f"source {n % 2}")
            for n in range(1200)
        ],
    )
    weights = spark.createDataFrame(
        [("hot", 1.0), ("source 0", 1.0), ("source 1", 0.0)], ["source", "weight"]
    )

    def collect_mixture(df, seed: int) -> list[tuple]:
        mixture = Mixture(
            df, weights, scale=0.5, block_words=20, blocks_per_shard=60, seed=seed
        )
        return [
            (row["shard"], row["source"], row["doc_id"])
            for row in collect_records(mixture.documents("shard"))
        ]

    mixed = collect_mixture(corpus, 0)
    assert Counter(source for _, source, _ in mixed) == {"hot": 300, "source 0": 300}
    assert Counter(shard for shard, _, _ in mixed) == dict.fromkeys(range(5), 120)
    assert len(list(groupby(source for _, source, _ in mixed))) > 250
    assert (
        mixed == collect_mixture(corpus.repartition(3), 0) != collect_mixture(corpus, 1)
    )


@pytest.mark.parametrize(
    ("population", "marked", "draws"), [(12, 5, 6), (9, 9, 4), (3000, 700, 1500)]
)
def test_samples_follow_hypergeometric_distribution(spark, population, marked, draws):
    count = hypergeometric.sample_hypergeometric(
        *(lit(n).cast("long") for n in (population, marked, draws)), col("id")
    )
    histogram = collect_by_key(spark.range(4000).groupBy(count).count())
    combinations = [
        comb(marked, k) * comb(population - marked, draws - k) for k in range(draws + 1)
    ]
    expected_pmf = [count / comb(population, draws) for count in combinations]
    observed_pmf = [histogram.get(k, 0) / 4000 for k in range(draws + 1)]
    assert np.abs(np.cumsum(observed_pmf) - np.cumsum(expected_pmf)).max() < 0.03


@pytest.mark.parametrize("sources_per_tree", [256, 2])
def test_quotas_are_allocated_exactly_across_shards(
    spark, monkeypatch, sources_per_tree
):
    monkeypatch.setattr(hypergeometric, "SOURCES_PER_TREE", sources_per_tree)
    quotas = {0: 30_000, 1: 0, 2: 1, 3: 9000, 4: 777}
    num_shards = 100
    quotas_df = spark.createDataFrame(quotas.items(), ["source_id", "quota"])
    allocations = collect_records(
        hypergeometric.allocate_quotas(quotas_df, num_shards, seed=5)
    )
    allocated = Counter()
    shard_counts = np.zeros((num_shards, len(quotas)))
    for row in sorted(allocations, key=lambda row: row["shard"]):
        assert row["first"] == allocated[row["source_id"]]
        allocated[row["source_id"]] += row["draws"]
        shard_counts[row["shard"], row["source_id"]] = row["draws"]
    assert allocated == +Counter(quotas)
    assert np.ptp(shard_counts.sum(axis=1)) <= -(-len(quotas) // sources_per_tree)
    if sources_per_tree > len(quotas):
        share = quotas[3] / allocated.total()
        assert shard_counts[:, 3].var() == pytest.approx(
            allocated.total() / num_shards * share * (1 - share), rel=0.4
        )


def test_empty_input_produces_empty_mixture(no_documents):
    mixture = Mixture(no_documents, assign_cyclic_weights(no_documents, [1]))
    assert mixture.report().collect() == mixture.documents().collect() == []

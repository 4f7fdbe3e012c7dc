"""Scalability tests: efficient query plans, skew handling and bounded task sizes."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from ledgerlake.jobs.export import export_month
from ledgerlake.operators.change_log import apply_changes
from ledgerlake.operators.joins import join_on_id
from ledgerlake.operators.running import count_before, with_running_aggregates
from ledgerlake.operators.summary import audit_summary, monthly_summary
from ledgerlake.plans import changes, summary
from ledgerlake.schemas import AMOUNT
from ledgerlake.session import default_settings
from ledgerlake.sources.tables import read_table
from tests.support import collect_by_key, get_executed_plan, rows

# Make Spark plan queries over a few thousand rows as it would at terabyte scale.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame in which 90% of the rows have the same owner."""
    with default_settings(spark, LARGE_SCALE_CONF):
        owner = when(col("id") % 10 == 0, col("id")).otherwise(1)
        yield spark.range(0, 40_000, numPartitions=8).withColumn("owner", owner)


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower the target rows per task to 500 for applying changes and auditing summaries."""
    monkeypatch.setattr("ledgerlake.operators.change_log.ROWS_PER_TASK", 500)
    monkeypatch.setattr("ledgerlake.operators.summary.AUDITED_ROWS_PER_TASK", 500)


def _create_self_invoices(ids, amount=10):
    return ids.select(
        *(col("id").alias(name) for name in ("invoice_id", "issuer_id", "receiver_id")),
        lit("2024-01-15").cast("timestamp_ntz").alias("issue_date"),
        lit(amount).cast(AMOUNT).alias("amount_usd"),
    )


def test_summary_uses_one_pruned_filtered_scan_and_one_shuffle(spark, small_dir):
    with default_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(summary.trailing_summary(spark, small_dir))
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert "partial_sum" in plan
    assert "GreaterThanOrEqual(issue_date" in plan
    assert "invoice_id" not in plan


def test_messages_are_parsed_once(spark, small_dir):
    assert (
        get_executed_plan(changes.late_invoices(spark, small_dir)).count("from_json")
        == 1
    )


def test_skew_join_splits_hot_key_between_two_aggregations(skewed):
    owner_counts = skewed.groupBy("owner").count()
    assert "skew=true" in get_executed_plan(
        join_on_id(skewed, owner_counts, "owner").groupBy("owner").max("id", "count")
    )


@pytest.mark.parametrize("ties", [False, True])
def test_running_count_spreads_hot_key_across_partitions(skewed, tiny_slices, ties):
    df = skewed.withColumn("position", lit(0) if ties else col("id"))
    result = with_running_aggregates(
        df, ["owner"], ["position"], {"before": count_before()}, ties=ties
    )
    partition_stats = collect_by_key(
        result.groupBy(spark_partition_id()).agg(F.count("*"), F.max("before"))
    )
    assert max(size for size, _ in partition_stats.values()) < 0.35 * 40_000
    assert max(running_count for _, running_count in partition_stats.values()) == (
        0 if ties else 36_000 - 1
    )


def test_running_aggregate_scans_and_shuffles_input_once_after_sampling(
    skewed, tiny_slices
):
    result = with_running_aggregates(
        skewed.withColumn("note", F.hex("id")),
        ["owner"],
        ["id"],
        {"before": count_before()},
    )
    plan = get_executed_plan(result.filter("owner > 0").select("note", "before"))
    assert plan.count("Range (") == plan.count("ReusedExchange") == 1


@pytest.mark.parametrize("count", [8_000, 24_000])
def test_apply_changes_bounds_partition_size_as_input_grows(spark, small_tasks, count):
    changed_ids = range(0, count + 100, 10)
    updates = _create_self_invoices(spark.range(0, count + 100, 10), 7).withColumn(
        "is_deleted", col("invoice_id") % 20 == 0
    )
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        merged = apply_changes(_create_self_invoices(spark.range(count)), updates)
        actual = collect_by_key(
            merged.select("invoice_id", "amount_usd", spark_partition_id())
        )
        assert get_executed_plan(merged).count("Exchange hashpartitioning") == 2
    expected = {
        n: 7 if n in changed_ids else 10
        for n in {*range(count), *changed_ids}
        if n % 20
    }
    assert {n: amount for n, (amount, _) in actual.items()} == expected
    assert (
        max(
            Counter(
                partition_id
                for n, (_, partition_id) in actual.items()
                if n not in changed_ids
            ).values()
        )
        <= 500
    )


def test_small_change_set_is_applied_without_shuffling_invoices(spark, small_tasks):
    updates = _create_self_invoices(spark.range(100)).withColumn(
        "is_deleted", lit(False)
    )
    assert "hashpartitioning" not in get_executed_plan(
        apply_changes(_create_self_invoices(spark.range(8_000)), updates)
    )


def test_audit_scales_partitions_with_row_count_before_aggregating(spark, small_tasks):
    stored_summary = monthly_summary(_create_self_invoices(spark.range(20_000)))
    audit = audit_summary(stored_summary, _create_self_invoices(spark.range(3, 20_005)))
    plan = get_executed_plan(audit)
    exchange_match = re.search(
        r"partial_max.*?hashpartitioning\([^)]*, (\d+)\), (\w+)", plan, re.DOTALL
    )
    assert int(exchange_match[1]) >= 20_000 / 500
    assert exchange_match[2] == "REPARTITION_BY_NUM"
    assert list(collect_by_key(audit).values()) == [(5, 3, 0, 20, False)]

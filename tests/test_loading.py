"""Tests for raw invoice ingestion and mock data generation."""

from collections import Counter
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from ledgerlake.jobs import loading as jobs
from ledgerlake.operators import mock_data
from ledgerlake.sources.batches import BatchTable
from tests.support import at, collect_by_key, create_dataframe, rows

NOW = "2024-02-01 00:00:00"
SUBMITTED_ROWS = [
    (1, 10, None, "DEFAULT", "1", None, "1.005"),
    (2, 20, "", "2024-01-05", "1", "2", "5"),
    (3, 20, None, "2024-02-30", "99", "x", None),
    (4, 30, " ", "2024-01-05", "2", "1", "7"),
]


@pytest.fixture
def customers(spark):
    return create_dataframe(spark, "customers", [(1, "A"), (2, "B")])


@pytest.fixture
def raw(spark):
    return create_dataframe(spark, "raw_invoices", SUBMITTED_ROWS)


@pytest.fixture
def table(spark, root):
    return BatchTable(spark, f"{root}/invoices", jobs.LOADED_INVOICES)


@pytest.fixture
def quarantine(spark, root):
    return BatchTable(spark, f"{root}/quarantine", jobs.REJECTED_INVOICES)


def test_quarantined_row_keeps_raw_values_and_all_rejection_reasons(
    raw, customers, table, quarantine
):
    jobs.load_invoices(raw, customers, table, quarantine, NOW)
    reasons = (
        "amount_usd_missing,issue_date_invalid,receiver_id_invalid,issuer_id_unknown"
    )
    assert rows(quarantine.read()) == {(*SUBMITTED_ROWS[2], reasons): 1}
    assert collect_by_key(table.read().select("row_id", "invoice_id")) == {
        1: 1,
        2: 2,
        4: 3,
    }


def test_load_resumes_after_failure_between_quarantine_and_table_writes(
    raw, customers, table, quarantine
):
    jobs.load_invoices(raw.filter("row_id = 2"), customers, table, quarantine, NOW)
    quarantine.commit(
        raw.filter("row_id = 3").withColumn("reasons", lit("issue_date_invalid"))
    )
    jobs.load_invoices(raw, customers, table, quarantine, NOW)
    assert collect_by_key(table.read().select("row_id", "invoice_id")) == {
        2: 1,
        1: 2,
        4: 3,
    }
    assert quarantine.read().count() == 1


@pytest.mark.parametrize(("stop", "committed"), [(False, {10, 30}), (True, {10})])
def test_invalid_row_rolls_back_its_batch(
    spark, root, raw, customers, quarantine, stop, committed
):
    table = BatchTable(spark, root, jobs.BATCHED_INVOICES)
    report = jobs.load_batches(
        raw, customers, table, quarantine, NOW, stop_at_failure=stop
    )
    assert collect_by_key(report.select("batch_id", "is_committed")) == {
        batch_id: batch_id in committed for batch_id in (10, 20, 30)
    }
    assert collect_by_key(table.read().select("batch_id", "row_id")).keys() == committed


def test_committed_batch_rejects_late_rows(spark, root, raw, customers, quarantine):
    table = BatchTable(spark, root, jobs.BATCHED_INVOICES)
    initial_report = rows(jobs.load_batches(raw, customers, table, quarantine, NOW))
    late_rows = [
        (5, 10, None, "no date", "1", "2", "5"),
        (6, 30, None, "DEFAULT", "1", "2", "5"),
    ]
    raw_with_late_rows = create_dataframe(
        spark, "raw_invoices", SUBMITTED_ROWS + late_rows
    )
    for _ in range(2):
        assert (
            rows(
                jobs.load_batches(raw_with_late_rows, customers, table, quarantine, NOW)
            )
            == initial_report
        )
    assert rows(quarantine.read()) == {(*row, "batch_closed"): 1 for row in late_rows}


def test_mock_invoices_are_uniformly_distributed(spark):
    count = 6000
    ids, times, issuers, receivers, amounts = zip(
        *rows(mock_data.mock_invoices(spark, NOW, count, customers=3))
    )
    assert sorted(ids) == list(range(1, count + 1))
    assert not any(time.microsecond for time in times)
    time_histogram = Counter(
        (at(NOW) - time - timedelta(seconds=1)) // (mock_data.HISTORY / 4)
        for time in times
    )
    amount_histogram = Counter(
        (amount - Decimal("0.01")) // 2_500_000 for amount in amounts
    )
    for histogram in (time_histogram, amount_histogram):
        assert dict(histogram) == pytest.approx(
            dict.fromkeys(range(4), count / 4), rel=0.1
        )
    pairs = [
        (issuer, receiver)
        for issuer in (1, 2, 3)
        for receiver in (1, 2, 3)
        if issuer != receiver
    ]
    assert dict(Counter(zip(issuers, receivers))) == pytest.approx(
        dict.fromkeys(pairs, count / 6), rel=0.1
    )


def test_mock_data_depends_on_seed_but_not_partitioning(spark, monkeypatch):
    def generate_tables(seed: int) -> list[Counter]:
        return [
            rows(mock_data.mock_customers(spark, 99, seed)),
            rows(mock_data.mock_invoices(spark, NOW, 99, 9, seed)),
        ]

    baseline = generate_tables(0)
    reseeded = generate_tables(1)
    monkeypatch.setattr(mock_data, "ROWS_PER_TASK", 3)
    assert generate_tables(0) == baseline
    assert baseline[0] != reseeded[0] and baseline[1] != reseeded[1]


def test_mock_invoices_require_at_least_two_customers(spark):
    with pytest.raises(ValueError, match="at least 2 customers"):
        mock_data.mock_invoices(spark, NOW, customers=1)

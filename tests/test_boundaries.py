"""Boundary tests for reports, using small inputs and hand-calculated expected results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from ledgerlake.catalog import PLAN_REGISTRY
from tests.support import at, collect_by_key, invoice, rows, write_tables

NOON = at("2024-01-31 12:00:00")
DAY = timedelta(days=1)
TICK = timedelta(microseconds=1)
JANUARY = date(2024, 1, 1)


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: PLAN_REGISTRY[name](
        spark, write_tables(tmp_path, **tables)
    )


def make_payment(payment_id, invoice_id, amount, paid_at=NOON, payer=2) -> tuple:
    return payment_id, invoice_id, payer, paid_at, Decimal(amount)


def test_payment_status_is_exact_to_the_cent(run):
    payments = [
        make_payment(1, 1, "9.99"),
        make_payment(2, 2, "10"),
        make_payment(2, 2, "10"),
        make_payment(3, 3, "10.01"),
    ]
    payments += [
        make_payment(4, 4, "10"),
        make_payment(5, 4, "-10"),
        make_payment(6, 5, "1"),
    ]
    result = run(
        "payment_status",
        invoices=[*map(invoice, range(1, 5)), invoice(5, amount="0")],
        payments=payments,
    )
    expected = {
        1: "partly_paid",
        2: "paid",
        3: "overpaid",
        4: "unpaid",
        5: "not_payable",
    }
    assert collect_by_key(result.select("invoice_id", "status")) == expected


def test_aging_buckets_include_upper_bound_and_ignore_payments_after_cutoff(run):
    ages = [0, 30, 31, 60, 61, 90, 91, -1]
    invoices = [
        invoice(n, amount=2**n, issued=NOON - age * DAY) for n, age in enumerate(ages)
    ]
    payments = [
        make_payment(1, 6, "4", NOON + DAY / 2 - TICK),
        make_payment(2, 6, "60", NOON + DAY / 2),
    ]
    assert collect_by_key(
        run("receivables_aging", invoices=invoices, payments=payments)
    ) == {1: (7, 123, 3, 12, 48, 60)}


def test_payment_matching_uses_inclusive_ninety_day_lookback(run):
    times = [NOON - 90 * DAY - TICK, NOON - 90 * DAY, NOON, NOON, NOON + TICK]
    payments = [
        make_payment(1, None, "10"),
        make_payment(2, None, "10", payer=None),
        make_payment(3, None, "10.01"),
        make_payment(4, 2, "10"),
    ]
    invoices = [invoice(n, issued=time) for n, time in enumerate(times)]
    result = run("match_unreferenced_payments", invoices=invoices, payments=payments)
    assert collect_by_key(result) == {1: (3, 2), 2: (0, None), 3: (0, None)}


def test_duplicate_detection_includes_gap_of_exactly_one_day(run):
    invoices = [
        invoice(n, issued=NOON + gap)
        for n, gap in enumerate([0 * DAY, 0 * DAY, DAY, 2 * DAY + TICK])
    ]
    result = run("duplicate_invoices", invoices=invoices).select(
        "invoice_id", "previous_invoice_id", "gap_seconds"
    )
    assert collect_by_key(result) == {1: (0, 0), 2: (1, 86_400)}


def test_outliers_exceed_ten_median_absolute_deviations_using_lower_median(run):
    amounts = ["79.99", "98", "99", "100", "100", "102", "103", "104", "120", "120.01"]
    invoices = [invoice(n, 1, amount=amount) for n, amount in enumerate(amounts)]
    small_sample = [
        invoice(n, 2, amount=amount) for n, amount in enumerate(amounts[:9], 10)
    ]
    result = run("amount_outliers", invoices=invoices + small_sample)
    assert collect_by_key(
        result.select("invoice_id", "median_amount", "median_deviation")
    ) == {0: (100, 2), 9: (100, 2)}


def test_risk_features_use_thirty_day_lookback_excluding_same_timestamp(run):
    earlier = [
        invoice(1, 1, 3, "1", NOON - 30 * DAY - TICK),
        invoice(2, 1, 2, "2", NOON - 30 * DAY),
    ]
    simultaneous = [invoice(3, 1, 2, "4", NOON), invoice(4, 1, None, "8", NOON)]
    result = collect_by_key(run("risk_features", invoices=earlier + simultaneous))
    assert result[1] == (1, 0, None, None, 0, 0, 0)
    assert (result[3], result[4]) == (
        (1, 2, 1.5, 30 * 86_400, 1, 2, 1),
        (1, 2, 1.5, 30 * 86_400, 1, 2, None),
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [("reciprocal_trade", (1, 2, 7, 1, 6, 3)), ("circular_trade", (1, 2, 3, 5, 4))],
)
def test_trade_cycles_must_close_within_same_month(run, name, expected):
    edges = [
        (1, 2, "3"),
        (1, 2, "4"),
        (2, 1, "1"),
        (2, 3, "5"),
        (3, 1, "6"),
        (3, 2, "0"),
        (1, 3, "9", "2024-02-01"),
    ]
    assert rows(
        run(name, invoices=[invoice(n, *edge) for n, edge in enumerate(edges)])
    ) == {(JANUARY, *expected): 1}


def test_profile_as_of_join_is_inclusive_and_preserves_null_rating(run):
    versions = [(NOON - DAY, "A"), (NOON, "B"), (NOON, None), (NOON + TICK, "C")]
    profiles = [
        (n, 1, time, None, None, rating, None)
        for n, (time, rating) in enumerate(versions)
    ]
    invoices = [
        invoice(n, issued=time)
        for n, time in enumerate([NOON - 2 * DAY, NOON - TICK, NOON])
    ]
    result = run("profile_at_issue", invoices=invoices, business_profiles=profiles)
    expected = {0: (None, None), 1: (0, "A"), 2: (2, None)}
    assert (
        collect_by_key(
            result.select("invoice_id", "issuer_profile_id", "issuer_rating")
        )
        == expected
    )

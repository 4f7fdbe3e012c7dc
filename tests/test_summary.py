"""Tests for the monthly summary and the jobs that maintain the summary table."""

from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from ledgerlake.jobs.export import (
    check_summary,
    correct_summary,
    export_month,
    export_months,
    refresh_day,
)
from ledgerlake.operators.summary import monthly_summary, trailing_summary
from ledgerlake.schemas import MONTH
from ledgerlake.sources.tables import read_table
from tests.support import list_parquet_files, create_dataframe, invoice, rows

DECEMBER = date(2023, 12, 1)
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
MARCH = date(2024, 3, 1)
INVOICES = [
    invoice(1, 1, 2, "999.90", "2024-01-01 00:00:00"),
    invoice(2, 2, 1, "100.10", "2024-01-15 10:30:45.999999"),
    invoice(3, 1, 3, "0.01", "2024-01-31 23:59:59.999999"),
    invoice(4, 3, 1, "50.00", "2024-02-01 00:00:00"),
    invoice(5, None, 2, "7.00", "2024-01-20 12:00:00"),
    invoice(6, 1, None, "3.00", "2024-01-21 12:00:00"),
    invoice(7, 2, 2, "10.00", "2024-01-22 12:00:00"),
    invoice(8, 1, 2, "9999999999.99", "2023-12-31 23:59:59.999999"),
    invoice(9, 2, 1, "-0.10", "2024-01-25 12:00:00"),
]
JANUARY_ROWS = Counter(
    (business_id, JANUARY, Decimal(issued), Decimal(received))
    for business_id, issued, received in [
        (1, "1002.91", "100.00"),
        (2, "110.00", "1016.90"),
        (3, "0.00", "0.01"),
        (None, "7.00", "0.00"),
        (None, "0.00", "3.00"),
    ]
)


@pytest.fixture
def invoices(spark):
    return create_dataframe(spark, "invoices", INVOICES)


def _list_files_outside_months(table, *months: date) -> set[Path]:
    return {
        path
        for path in list_parquet_files(table.root)
        if not any(f"{MONTH}={month}" in path.parts for month in months)
    }


def test_single_month_trailing_summary_matches_monthly_summary(invoices):
    expected = Counter(
        (business_id, *totals) for business_id, _, *totals in JANUARY_ROWS
    )
    assert rows(trailing_summary(invoices, "2024-01-02", 1)) == expected


@pytest.mark.parametrize(("as_of", "months"), [("2024-01-15", 0), ("January", 1)])
def test_trailing_summary_rejects_invalid_period(invoices, as_of, months):
    with pytest.raises(ValueError):
        trailing_summary(invoices, as_of, months)

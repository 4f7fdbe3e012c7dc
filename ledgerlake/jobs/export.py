"""Build and repair the stored monthly summary. Run dates are validated before anything is written."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

from ledgerlake.functions.dates import truncate_to_month, month_start
from ledgerlake.operators.change_log import (
    apply_changes,
    extract_valid_changes,
    latest_changes,
)
from ledgerlake.operators.periods import (
    filter_through_date,
    filter_by_month,
    filter_by_months,
)
from ledgerlake.operators.summary import audit_summary, monthly_summary
from ledgerlake.sources.monthly import MonthlyTable
from ledgerlake.workspace import materialize


def export_months(
    invoices: DataFrame, table: MonthlyTable, run_dates: Iterable[str | date]
) -> None:
    """Rebuild the months containing the run dates in a single pass over the invoices."""
    months = {month_start(run_date) for run_date in run_dates}
    table.replace_months(monthly_summary(filter_by_months(invoices, months)), months)


def export_month(
    invoices: DataFrame, table: MonthlyTable, run_date: str | date
) -> None:
    """Rebuild the entire month containing the run date, including days after it."""
    table.replace_months(
        monthly_summary(filter_by_month(invoices, run_date)), [run_date]
    )


def refresh_day(invoices: DataFrame, table: MonthlyTable, run_date: str | date) -> None:
    """Rebuild the run date's month as of the end of that day, regardless of when the job runs."""
    export_month(filter_through_date(invoices, run_date), table, run_date)


def _materialize_latest_changes(messages: DataFrame) -> DataFrame:
    return materialize(
        latest_changes(extract_valid_changes(messages)), "latest-changes"
    )


def check_summary(
    invoices: DataFrame, messages: DataFrame, table: MonthlyTable
) -> DataFrame:
    """Run ``audit_summary`` on the stored months against the invoices with the changes in ``messages`` applied."""
    return audit_summary(
        table.read(), apply_changes(invoices, _materialize_latest_changes(messages))
    )


def correct_summary(
    invoices: DataFrame, messages: DataFrame, table: MonthlyTable
) -> list[date]:
    """Rebuild only the months affected by the changes in ``messages``, and return those months.

    Changes have no before image, so an invoice's previous month is looked up in ``invoices``.
    """
    changes = _materialize_latest_changes(messages)
    old_rows = invoices.join(changes, "invoice_id", "left_semi")
    dates = old_rows.select("issue_date").union(changes.select("issue_date")).dropna()
    months = sorted(
        row[0]
        for row in dates.select(truncate_to_month("issue_date")).distinct().collect()
    )
    export_months(
        apply_changes(filter_by_months(invoices, months), changes), table, months
    )
    return months

"""Filter invoices by calendar period.

Each filter is a plain range predicate on ``issue_date``, so a database can use an index. If the
invoices are partitioned by month, the range is also applied to the month column for partition pruning.
"""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ledgerlake.functions.dates import (
    date_literal,
    trailing_month_range,
    truncate_to_month,
    month_start,
    parse_date,
    timestamp_literal,
)
from ledgerlake.schemas import MONTH


def filter_from_date(invoices: DataFrame, day: str | date) -> DataFrame:
    """Return invoices issued on or after ``day``."""
    if MONTH in invoices.columns:
        invoices = invoices.filter(col(MONTH) >= date_literal(month_start(day)))
    return invoices.filter(col("issue_date") >= timestamp_literal(parse_date(day)))


def filter_before_date(invoices: DataFrame, day: str | date) -> DataFrame:
    """Return invoices issued before the start of ``day``."""
    if MONTH in invoices.columns:
        invoices = invoices.filter(col(MONTH) < date_literal(day))
    return invoices.filter(col("issue_date") < timestamp_literal(parse_date(day)))


def filter_through_date(invoices: DataFrame, day: str | date) -> DataFrame:
    """Return invoices issued on or before ``day``."""
    return filter_before_date(invoices, parse_date(day) + timedelta(days=1))


def _filter_month_range(
    invoices: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    filtered = filter_from_date(invoices, first_month)
    return (
        filtered
        if last_month == month_start(date.max)
        else filter_before_date(filtered, month_start(last_month, 1))
    )


def filter_trailing_months(
    invoices: DataFrame, as_of: str | date, months: int
) -> DataFrame:
    """Return invoices in the ``months`` full calendar months ending with the month of ``as_of``."""
    return _filter_month_range(invoices, *trailing_month_range(as_of, months))


def filter_by_month(invoices: DataFrame, day: str | date) -> DataFrame:
    """Return invoices in the full calendar month containing ``day``, including later days."""
    return filter_trailing_months(invoices, day, 1)


def filter_by_months(invoices: DataFrame, days: Iterable[str | date]) -> DataFrame:
    """Return invoices in the full calendar months containing any of ``days``."""
    months = sorted({month_start(day) for day in days})
    if not months:
        return invoices.filter(lit(False))
    invoices_in_range = _filter_month_range(invoices, months[0], months[-1])
    if month_start(months[0], len(months) - 1) == months[-1]:
        return invoices_in_range
    month = col(MONTH) if MONTH in invoices.columns else truncate_to_month("issue_date")
    return invoices_in_range.filter(
        month.isin([date_literal(first_day) for first_day in months])
    )

"""Monthly summary plans: exports, storage layouts and derived reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerlake.functions.dates import date_literal, month_start
from ledgerlake.jobs import export
from ledgerlake.operators import summary
from ledgerlake.plans.defaults import resolve_output_dir
from ledgerlake.schemas import MONTH, SUMMARY
from ledgerlake.sources.monthly import GroupedSummaryTable, SummaryTable
from ledgerlake.sources.tables import empty_dataframe, read_table, read_tables

DAILY_RUNS = ("2023-12-29", "2023-12-30", "2024-01-01", "2024-01-02")
BACKFILL_RUNS = (
    *(month_start("2022-01-01", offset) for offset in range(25)),
    "2023-11-20",
)

QUARTERLY_DASHBOARD = """
    SELECT business_id,
           trunc(issue_date_yearmonth, 'quarter') AS quarter_start,
           count(*) AS active_months,
           CAST(sum(total_amount_issued) AS DECIMAL(22, 2)) AS total_amount_issued,
           CAST(sum(total_amount_received) AS DECIMAL(22, 2)) AS total_amount_received,
           CAST(sum(total_amount_issued - total_amount_received) AS DECIMAL(22, 2)) AS net_amount
    FROM invoice_by_business
    WHERE issue_date_yearmonth BETWEEN DATE '2023-01-01' AND DATE '2023-12-01' AND business_id IS NOT NULL
    GROUP BY business_id, quarter_start"""


def _write_summary_table(invoices: DataFrame, output: str | None) -> SummaryTable:
    table = SummaryTable(
        invoices.sparkSession, resolve_output_dir(invoices.sparkSession, output)
    )
    table.replace_all(summary.monthly_summary(invoices))
    return table


def monthly_export(
    spark: SparkSession,
    data_dir: str,
    run_date: str | date = "2023-11-01",
    output: str | None = None,
) -> DataFrame:
    """Export each business's issued and received totals for the month containing ``run_date``."""
    table = SummaryTable(spark, resolve_output_dir(spark, output))
    export.export_month(read_table(spark, data_dir, "invoices"), table, run_date)
    return table.read_month(run_date)


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[str | date] = DAILY_RUNS,
    output: str | None = None,
) -> DataFrame:
    """Run the daily refresh for each date, overwriting its month partition. Missed days are not backfilled."""
    invoices = read_table(spark, data_dir, "invoices")
    table = SummaryTable(spark, resolve_output_dir(spark, output))
    for run_date in run_dates:
        export.refresh_day(invoices, table, run_date)
    return table.read()


def backfill_months(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[str | date] = BACKFILL_RUNS,
    output: str | None = None,
) -> DataFrame:
    """Backfill multiple months of the summary table in a single pass."""
    table = SummaryTable(spark, resolve_output_dir(spark, output))
    export.export_months(read_table(spark, data_dir, "invoices"), table, run_dates)
    return table.read()


def replace_month(
    spark: SparkSession,
    data_dir: str,
    rebuilt: str | date = "2023-11-01",
    withdrawn: str | date = "2024-01-01",
    output: str | None = None,
) -> DataFrame:
    """Write the full summary, then recompute the ``rebuilt`` month and clear the ``withdrawn`` month."""
    invoices = read_table(spark, data_dir, "invoices")
    table = _write_summary_table(invoices, output)
    export.export_month(invoices, table, rebuilt)
    table.replace_months(empty_dataframe(spark, SUMMARY), [withdrawn])
    return table.read()


def summary_correction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the full summary, then rebuild the months affected by the change log."""
    invoices, messages = read_tables(spark, data_dir, "invoices", "invoice_messages")
    table = _write_summary_table(invoices, output)
    months = export.correct_summary(invoices, messages, table)
    return table.read().withColumn(
        "was_rebuilt", col(MONTH).isin([date_literal(month) for month in months])
    )


def summary_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the full summary, reconcile it against the change log and report the discrepancies per month."""
    invoices, messages = read_tables(spark, data_dir, "invoices", "invoice_messages")
    return export.check_summary(
        invoices, messages, _write_summary_table(invoices, output)
    )


def summary_by_business_layout(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the summary partitioned by month and business group for efficient single-business reads."""
    table = GroupedSummaryTable(spark, resolve_output_dir(spark, output))
    table.replace_all(summary.monthly_summary(read_table(spark, data_dir, "invoices")))
    return table.read()


def summary_dashboard_sql(
    spark: SparkSession,
    data_dir: str,
    query: str = QUARTERLY_DASHBOARD,
    output: str | None = None,
) -> DataFrame:
    """Write the summary and run a SQL query against it. The default query returns quarterly totals for 2023."""
    return _write_summary_table(read_table(spark, data_dir, "invoices"), output).sql(
        query
    )


def trailing_summary(
    spark: SparkSession,
    data_dir: str,
    as_of: str | date = "2024-01-15",
    months: int = 6,
) -> DataFrame:
    """Return each business's issued and received totals over the trailing ``months`` calendar months."""
    return summary.trailing_summary(
        read_table(spark, data_dir, "invoices"), as_of, months
    )


def trailing_growth(
    spark: SparkSession,
    data_dir: str,
    as_of: str | date = "2024-01-15",
    months: int = 6,
    output: str | None = None,
) -> DataFrame:
    """Write the summary and use it to compute each business's trailing period-over-period growth."""
    table = _write_summary_table(read_table(spark, data_dir, "invoices"), output)
    return summary.trailing_growth(table.read(), as_of, months)


def rolling_summary(spark: SparkSession, data_dir: str, months: int = 3) -> DataFrame:
    """Return each business's rolling totals for every month in which it was active."""
    return summary.rolling_summary(
        summary.monthly_summary(read_table(spark, data_dir, "invoices")), months
    )


def month_to_date_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's month-to-date totals for all daily runs in a single pass."""
    return summary.month_to_date_totals(read_table(spark, data_dir, "invoices"))


def summary_from_role_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate issued and received totals separately and join them, to cross-check the single-pass summary."""
    invoices = read_table(spark, data_dir, "invoices")
    return summary.combine_totals(
        summary.issued_totals(invoices), summary.received_totals(invoices)
    )

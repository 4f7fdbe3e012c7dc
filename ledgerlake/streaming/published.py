"""Publish the current invoices and their monthly summary as plain Parquet tables for other query engines."""

from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerlake.functions.dates import date_literal, truncate_to_month
from ledgerlake.operators.change_log import apply_changes
from ledgerlake.operators.periods import filter_by_months
from ledgerlake.schemas import MONTH, MONTHLY_INVOICES
from ledgerlake.sources.monthly import MonthlyTable
from ledgerlake.streaming.totals import CorrectedSummary, Months


class LiveTables(CorrectedSummary):
    """Publish ``root/invoices`` alongside the corrected ``root/summary``, both partitioned by month.

    Each batch overwrites only the partitions for the old and new months of its invoices. These are rebuilt from the
    initial snapshot and the job's state, never from the published files, so retrying a batch repairs an interrupted
    publish. Rewriting a whole month is expensive, so use an hourly trigger for this job.
    """

    def __init__(self, root: str, invoices: DataFrame):
        self._starting_invoices = invoices
        self.published_invoices = MonthlyTable(
            invoices.sparkSession,
            f"{root}/invoices",
            MONTHLY_INVOICES,
            sort_by=["invoice_id"],
        )
        super().__init__(root, invoices)

    def _copied(self, invoices: DataFrame) -> DataFrame:
        # Parquet statistics allow page skipping on dates, but not on TIMESTAMP_NTZ.
        return (
            super()._copied(invoices).withColumn(MONTH, truncate_to_month("issue_date"))
        )

    def _starting_in(self, months: list[date]) -> DataFrame:
        """Read the given months of the initial snapshot from a table that supports pruning by month."""
        if MONTH in self._starting_invoices.columns:
            return filter_by_months(self._starting_invoices, months)
        # A job may resume from a snapshot that was written without the month column.
        may_match = col(MONTH).isNull() | col(MONTH).isin(*map(date_literal, months))
        return filter_by_months(
            self._invoices.read().filter(may_match).drop(MONTH), months
        )

    def _publish(self, summary: DataFrame, months: Months) -> None:
        if months == []:
            return
        snapshot = self._starting_invoices
        observation = Observation()
        if months is not None:
            snapshot = self._starting_in(months)
            summary = summary.filter(col(MONTH).isin(*map(date_literal, months)))
        super()._publish(
            summary.observe(observation, F.sum("sides").alias("sides")), months
        )
        # The summary counts each invoice in these months twice: once for the issuer and once for the receiver.
        current = apply_changes(
            snapshot,
            self.changed.entries(),
            invoice_count=(observation.get["sides"] or 0) // 2,
        )
        self.published_invoices.replace(
            current.withColumn(MONTH, truncate_to_month("issue_date")), months
        )

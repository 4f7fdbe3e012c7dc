"""Rule-based risk analyses."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import portal, risk
from ledgerlake.sources.tables import read_table, read_tables


def risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time features for each invoice from its issuer's earlier invoices."""
    return risk.risk_features(read_table(spark, data_dir, "invoices"))


def risk_score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the default risk score against analyst verdicts at several thresholds."""
    return risk.risk_score_backtest(
        *read_tables(spark, data_dir, "invoices", "risk_reviews")
    )


def duplicate_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag likely duplicate invoices."""
    return risk.duplicate_invoices(read_table(spark, data_dir, "invoices"))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag invoices whose amount is an outlier relative to their issuer's median."""
    return risk.amount_outliers(read_table(spark, data_dir, "invoices"))


def shared_device_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag invoices whose issuer and receiver have used the same device in the portal."""
    return portal.shared_device_invoices(
        *read_tables(spark, data_dir, "invoices", "portal_activity")
    )


def risk_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invoices flagged by the duplicate, outlier or shared-device rules that have no verdict yet."""
    rules = {
        "duplicate": duplicate_invoices,
        "outlier": amount_outliers,
        "shared_device": shared_device_invoices,
    }
    findings = {name: rule(spark, data_dir) for name, rule in rules.items()}
    return risk.review_queue(findings, read_table(spark, data_dir, "risk_reviews"))

"""Graph analytics on the trading and ownership networks."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.graph import (
    circles,
    communities,
    components,
    distance,
    importance,
    ownership,
    rings,
)
from ledgerlake.sources.tables import read_table, read_tables


def reciprocal_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of businesses that invoice each other in the same month."""
    return circles.reciprocal_trade(read_table(spark, data_dir, "invoices"))


def circular_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoicing cycles of three businesses in the same month."""
    return circles.circular_trade(read_table(spark, data_dir, "invoices"))


def trading_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cycles of any length among invoices with the same amount and month."""
    return rings.find_trading_rings(read_table(spark, data_dir, "invoices"))


def trading_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group businesses into the connected components of the trading graph."""
    return components.find_trading_groups(read_table(spark, data_dir, "invoices"))


def trading_communities(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Detect communities of businesses that mostly invoice one another."""
    return communities.find_trading_communities(
        read_table(spark, data_dir, "invoices"), seed
    )


def business_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's PageRank centrality in the graph of invoiced amounts."""
    return importance.compute_business_pagerank(read_table(spark, data_dir, "invoices"))


def fraud_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hop count from each business to the nearest issuer of a confirmed fraudulent invoice."""
    return distance.compute_fraud_distance(
        *read_tables(spark, data_dir, "invoices", "risk_reviews")
    )


def corporate_group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate invoices by ultimate owner, including each group's intercompany total."""
    return ownership.summarize_corporate_groups(
        *read_tables(spark, data_dir, "invoices", "business_profiles")
    )

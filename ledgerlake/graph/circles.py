"""Detect billing cycles among two or three businesses within a month, which can inflate turnover."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, explode, greatest, least, struct

from ledgerlake.functions.dates import truncate_to_month
from ledgerlake.functions.money import amount_total
from ledgerlake.graph.network import join_both_endpoints, build_billing_edges
from ledgerlake.operators.joins import join_on_id
from ledgerlake.operators.parties import trades
from ledgerlake.schemas import MONTH, TOTAL
from ledgerlake.workspace import materialize


def reciprocal_trade(invoices: DataFrame) -> DataFrame:
    """Find pairs of businesses that billed each other in a month and compute their net amount, without a join."""
    is_a_to_b = col("issuer_id") < col("receiver_id")
    a_to_b = amount_total(is_a_to_b)
    b_to_a = amount_total(~is_a_to_b)
    return (
        trades(invoices)
        .groupBy(
            truncate_to_month("issue_date").alias(MONTH),
            least("issuer_id", "receiver_id").alias("business_a"),
            greatest("issuer_id", "receiver_id").alias("business_b"),
        )
        .agg(
            a_to_b.alias("amount_a_to_b"),
            b_to_a.alias("amount_b_to_a"),
            (a_to_b - b_to_a).cast(TOTAL).alias("net_amount"),
            count("*").alias("invoice_count"),
        )
        .filter((col("amount_a_to_b") > 0) & (col("amount_b_to_a") > 0))
    )


def _build_ranked_edges(invoices: DataFrame) -> DataFrame:
    """Aggregate monthly issuer-to-receiver edges and flag those whose target ranks higher by (degree, id)."""
    edge_totals = struct(
        amount_total().alias("amount"), count("*").alias("invoices")
    ).alias("leg")
    edges = build_billing_edges(trades(invoices))
    monthly_edges = materialize(
        edges.groupBy(
            truncate_to_month("issue_date").alias(MONTH), "source", "target"
        ).agg(edge_totals),
        "legs",
    )
    endpoints = monthly_edges.select(
        MONTH, explode(array("source", "target")).alias("node")
    )
    degrees = endpoints.groupBy(MONTH, "node").agg(count("*").alias("degree"))
    target_ranks_higher = array("source_degree", "source") < array(
        "target_degree", "target"
    )
    ranked_edges = join_both_endpoints(monthly_edges, degrees, [MONTH]).select(
        *monthly_edges.columns, target_ranks_higher.alias("ascends")
    )
    return materialize(ranked_edges, "ranked-legs")


def circular_trade(invoices: DataFrame) -> DataFrame:
    """Find all directed cycles of three businesses within a month, each listed from its lowest id.

    Each cycle is enumerated from its lowest-degree node by pairing that node's edges from and to
    higher-degree nodes. Few nodes outrank a hub, so this avoids pairing all of a hub's edges,
    and m edges produce at most about m^1.5 pairs (Suri and Vassilvitskii, 2011).
    """
    edges = _build_ranked_edges(invoices)

    def rename_edge_columns(
        df: DataFrame, source_alias: str, target_alias: str, totals_alias: str
    ) -> DataFrame:
        return df.select(MONTH, "source", "target", "leg").toDF(
            MONTH, source_alias, target_alias, totals_alias
        )

    out_edges = rename_edge_columns(
        edges.filter("ascends"), "quietest", "second", "out"
    )
    in_edges = rename_edge_columns(
        edges.filter(~col("ascends")), "third", "quietest", "back"
    )
    closing_edges = rename_edge_columns(edges, "second", "third", "across")
    cycles = join_on_id(
        out_edges.join(in_edges, ["quietest", MONTH]),
        closing_edges,
        ["second", "third", MONTH],
        "inner",
    )

    node_columns = ["quietest", "second", "third"]
    canonical_cycle = least(
        *(array(*node_columns[offset:], *node_columns[:offset]) for offset in range(3))
    )
    return cycles.select(
        MONTH,
        *(
            canonical_cycle[i].alias(f"business_{suffix}")
            for i, suffix in enumerate("abc")
        ),
        least("out.amount", "across.amount", "back.amount").alias("circular_amount"),
        (col("out.invoices") + col("across.invoices") + col("back.invoices")).alias(
            "invoice_count"
        ),
    )

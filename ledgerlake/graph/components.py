"""Find connected components in the graph of businesses linked by invoices.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020): nodes merge into neighbours until no edges remain. Each iteration removes a constant
fraction of the nodes on average, so the number of iterations is logarithmic regardless of graph
diameter, and each iteration processes a smaller graph than the previous one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, when, xxhash64

from ledgerlake.functions.money import amount_total, total
from ledgerlake.graph.network import (
    join_both_endpoints,
    build_billing_edges,
    add_reverse_edges,
    resolve_merged_labels,
    to_undirected,
)
from ledgerlake.operators.joins import join_on_id
from ledgerlake.operators.parties import explode_non_null_parties
from ledgerlake.workspace import ScratchTable, materialize


def _choose_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with its grandparent. A node's parent has the lowest hash among the node and its neighbours."""
    source, target = col("source"), col("target")
    salt = lit(seed)
    min_hash_node = when(
        xxhash64(salt, target) < xxhash64(salt, source), target
    ).otherwise(source)
    parents = (
        add_reverse_edges(edges)
        .groupBy(source.alias("node"))
        .agg(min_by(min_hash_node, xxhash64(salt, min_hash_node)).alias("via"))
    )
    return join_on_id(parents, parents.toDF("via", "label"), "via", "inner").drop("via")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``label`` to ``nodes`` that identifies each node's connected component."""
    merges = []
    remaining_edges = ScratchTable(to_undirected(edges), "links", count=count("*"))
    while remaining_edges["count"]:
        with remaining_edges as edge_table:
            merges.append(
                materialize(_choose_labels(edge_table.rows, seed=len(merges)), "merges")
            )
            contracted_edges = join_both_endpoints(edge_table.rows, merges[-1]).select(
                "source_label", "target_label"
            )
            remaining_edges = ScratchTable(
                to_undirected(contracted_edges.toDF("source", "target")),
                "links",
                count=count("*"),
            )
    return resolve_merged_labels(nodes, merges)


def find_trading_groups(invoices: DataFrame) -> DataFrame:
    """Return each business with its connected component's id (the lowest member id), size and total issued amount."""
    by_business = explode_non_null_parties(invoices).groupBy(
        col("business_id").alias("node")
    )
    issued_totals = by_business.agg(amount_total(col("is_issuer")).alias("issued"))
    members = materialize(
        connected_components(issued_totals, build_billing_edges(invoices)), "members"
    )
    components = members.groupBy("label").agg(
        F.min("node").alias("group_id"),
        count("*").alias("group_size"),
        total("issued").alias("group_amount"),
    )
    return join_on_id(members, components, "label").select(
        col("node").alias("business_id"), "group_id", "group_size", "group_amount"
    )

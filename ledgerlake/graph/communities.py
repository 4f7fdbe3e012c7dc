"""Detect communities of businesses that mostly bill one another, as peer groups for risk review.

Uses multistep greedy modularity optimisation (Schuetz and Caflisch, 2008): at each level, every community
merges with the neighbour that gives the highest modularity gain, and the merged communities become the
nodes of a coarser graph. Modularity discounts the weight expected from node degree alone, so a hub that
bills every business does not absorb them all into its community. Edges are weighted by invoice count,
because a single outlier amount would dominate the weights.
"""

from contextlib import ExitStack
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from ledgerlake.graph.network import (
    ENDPOINT_COLUMNS,
    join_both_endpoints,
    build_billing_edges,
    add_reverse_edges,
    resolve_merged_labels,
)
from ledgerlake.operators.joins import join_on_id
from ledgerlake.operators.parties import (
    filter_distinct_parties,
    explode_non_null_parties,
)
from ledgerlake.workspace import ScratchTable, materialize


def _compute_weighted_degrees(edges: DataFrame) -> ScratchTable:
    """Compute each node's weighted degree, and the ``modularity`` with each node as its own community."""
    weight = col("weight").cast("double")
    degree = col("volume")
    degrees = edges.groupBy(col("source").alias("node")).agg(
        F.sum(weight).alias("volume"),
        F.sum(when(col("source") == col("target"), weight).otherwise(0)).alias(
            "inside"
        ),
    )
    total_degree = F.sum(degree)
    modularity = F.sum("inside") / total_degree - F.sum(degree * degree) / (
        total_degree * total_degree
    )
    return ScratchTable(degrees, "volumes", whole=total_degree, modularity=modularity)


def _find_best_merges(edges: DataFrame, degrees: ScratchTable, seed: int) -> DataFrame:
    """Assign each node a new ``label``. Mutual best neighbours share a label with all nodes that select either."""
    source, target = map(col, ENDPOINT_COLUMNS)
    gain = (
        col("weight") - col("source_volume") * col("target_volume") / degrees["whole"]
    )
    # An edge has the same rank in both directions, so the selections cannot form a cycle longer than two.
    rank = struct(
        gain, xxhash64(lit(seed), least(*ENDPOINT_COLUMNS), greatest(*ENDPOINT_COLUMNS))
    )
    best_neighbour = max_by(target, when((source != target) & (gain > 0), rank))
    candidates = join_both_endpoints(edges, degrees.rows.select("node", "volume"))
    partners = (
        candidates.groupBy(source)
        .agg(coalesce(best_neighbour, source))
        .toDF("node", "partner")
    )
    with ScratchTable(partners, "choices") as partner_table:
        two_hop_partners = join_on_id(
            partner_table.rows,
            partner_table.rows.toDF("partner", "next"),
            "partner",
            "inner",
        )
        return materialize(
            two_hop_partners.select("node", least("partner", "next").alias("label")),
            "merges",
        )


def find_communities(
    nodes: DataFrame, edges: DataFrame, seed: int = 0, min_gain: float = 0.01
) -> DataFrame:
    """Add a community ``label`` to ``nodes``. ``edges`` must include both directions, with an integer ``weight``.

    Iteration stops at the first level that improves modularity by at most ``min_gain``. If that level
    reduced it, because too many communities merged into the same one at once, the level is rolled back.
    """
    merges, modularity = [], -inf
    with ExitStack() as stack:
        while (degrees := stack.enter_context(_compute_weighted_degrees(edges)))[
            "whole"
        ]:
            gain, modularity = degrees["modularity"] - modularity, degrees["modularity"]
            if gain <= min_gain:
                return resolve_merged_labels(nodes, merges if gain > 0 else merges[:-1])
            merges.append(_find_best_merges(edges, degrees, seed))
            merged_edges = (
                join_both_endpoints(edges, merges[-1])
                .groupBy("source_label", "target_label")
                .agg(F.sum("weight"))
            )
            coarsened_table = ScratchTable(
                merged_edges.toDF(*ENDPOINT_COLUMNS, "weight"), "ties"
            )
            stack.close()
            edges = stack.enter_context(coarsened_table).rows
    return resolve_merged_labels(nodes, merges)


def find_trading_communities(invoices: DataFrame, seed: int = 0) -> DataFrame:
    """Return each business with its community's id (the lowest member id) and size.

    ``internal_share`` is the fraction of its invoices with other businesses that are within its community;
    it is null for a business with no such invoices.
    """
    edges = add_reverse_edges(build_billing_edges(filter_distinct_parties(invoices)))
    weighted_edges = materialize(
        edges.groupBy("source", "target").agg(count("*").alias("weight")), "ties"
    )
    businesses = (
        explode_non_null_parties(invoices)
        .select(col("business_id").alias("node"))
        .distinct()
    )
    members = materialize(
        find_communities(businesses, weighted_edges, seed), "communities"
    )

    internal_weight = when(
        col("source_label") == col("target_label"), col("weight")
    ).otherwise(0)
    internal_shares = (
        join_both_endpoints(weighted_edges, members)
        .groupBy(col("source").alias("node"))
        .agg((F.sum(internal_weight) / F.sum("weight")).alias("internal_share"))
    )
    communities = members.groupBy("label").agg(
        F.min("node").alias("community_id"), count("*").alias("community_size")
    )
    return join_on_id(
        members.join(internal_shares, "node", "left"), communities, "label"
    ).select(
        col("node").alias("business_id"),
        "community_id",
        "community_size",
        "internal_share",
    )

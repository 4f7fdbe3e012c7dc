"""Compute the shortest-path distance from each business to confirmed fraud in the trading graph."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct

from ledgerlake.functions.rows import explode_variants
from ledgerlake.graph.network import (
    join_endpoint,
    build_billing_edges,
    add_reverse_edges,
    to_undirected,
)
from ledgerlake.operators.joins import join_on_id
from ledgerlake.operators.parties import explode_non_null_parties
from ledgerlake.operators.risk import verdicts
from ledgerlake.workspace import ScratchTable, materialize

MAX_STEPS_PER_PASS = 8


def _filter_edges_to_unvisited(edges: DataFrame, reached: DataFrame) -> DataFrame:
    return join_on_id(
        edges, reached.select(col("node").alias("target")), "target", "left_anti"
    )


def _select_nearest_origin(candidates: DataFrame) -> DataFrame:
    return (
        candidates.groupBy("node")
        .agg(F.min(struct("hops", "origin")).alias("best"))
        .select("node", "best.*")
    )


def _expand_frontier(reached: DataFrame, edges: DataFrame) -> DataFrame:
    candidates = join_endpoint(edges, "source", reached).select(
        "target", col("source_hops") + col("length"), "source_origin"
    )
    return _select_nearest_origin(candidates.toDF("node", "hops", "origin"))


def _materialize_unexplored_edges(edges: DataFrame, reached: DataFrame) -> ScratchTable:
    return ScratchTable(
        _filter_edges_to_unvisited(edges, reached),
        "edges",
        nodes=count_if(col("length") == 0),
    )


def find_nearest_origins(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Run a multi-source BFS, returning each reachable node's ``hops`` and nearest ``origin`` (lowest id on ties).

    Each pass expands the frontier by several hops. The edge table is rewritten to prune edges into visited nodes
    only once half of its nodes are visited, so the number of rewrites is logarithmic regardless of search depth.
    """
    frontier = materialize(
        origins.select("node", lit(0).alias("hops"), col("node").alias("origin")),
        "origins",
    )
    # Zero-length self-loops preserve each node's result across the steps of a pass.
    with_self_loops = explode_variants(
        {"source": col(source_column), "target": col("target"), "length": lit(length)}
        for source_column, length in (("source", 1), ("target", 0))
    )
    unexplored_edges = _materialize_unexplored_edges(
        edges.select(with_self_loops).distinct(), frontier
    )
    visited_dfs, depth, steps = [frontier], 0, 1
    while True:
        with unexplored_edges as edge_table:
            visited = None
            while not visited or 2 * visited["nodes"] < edge_table["nodes"]:
                expanded = reduce(_expand_frontier, [edge_table.rows] * steps, frontier)
                previous_visited, distances = visited, (
                    _select_nearest_origin(expanded.unionByName(visited.rows))
                    if visited
                    else expanded
                )
                visited = ScratchTable(
                    distances, "reached", depth=F.max("hops"), nodes=count("*")
                )
                if previous_visited:
                    previous_visited.discard()
                depth, steps = depth + steps, min(2 * steps, MAX_STEPS_PER_PASS)
                if visited["depth"] != depth:
                    return reduce(DataFrame.unionByName, visited_dfs, visited.rows)
                frontier = visited.rows.filter(col("hops") == depth)
            visited_dfs.append(visited.rows)
            unexplored_edges = _materialize_unexplored_edges(
                edge_table.rows, visited.rows
            )


def compute_fraud_distance(invoices: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each business with its hop count to the nearest issuer of a fraudulent invoice, or null if unreachable."""
    fraudulent_invoices = invoices.join(
        verdicts(reviews).filter("is_fraud"), "invoice_id", "left_semi"
    )
    flagged_issuers = (
        fraudulent_invoices.select(col("issuer_id").alias("node")).dropna().distinct()
    )
    edges = add_reverse_edges(to_undirected(build_billing_edges(invoices)))
    distances = find_nearest_origins(flagged_issuers, edges).toDF(
        "business_id", "hops", "nearest_flagged_id"
    )
    return (
        explode_non_null_parties(invoices)
        .select("business_id")
        .distinct()
        .join(distances, "business_id", "left")
    )

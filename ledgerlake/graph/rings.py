"""Detect rings of any length that bill the same amount in a cycle, using strongly connected components.

Each (month, amount) pair is a separate graph, and all are processed together with joins. Source and sink nodes are
trimmed first. Label propagation then finds each node's minimum hash among its ancestors and among its descendants.
Nodes whose two hashes are equal form rings. Any other ring consists of nodes with the same pair of hashes, so the
remaining nodes split into smaller subgraphs, which are processed in the same way.

Hashes propagate along edges and along one shortcut per node that doubles in length each step (pointer jumping), so a
chain or simple cycle of n businesses takes about log2(n) steps. Shortcuts can get stuck in short cycles, as in a
bidirectional chain. However, a node that receives the same hash from both directions already shares a ring with that
hash's node. If the hashes have not converged after log2(n) steps, such nodes are merged and the search restarts on the
contracted graph.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from ledgerlake.functions.dates import truncate_to_month
from ledgerlake.functions.rows import explode_variants
from ledgerlake.graph.network import (
    ENDPOINT_COLUMNS,
    join_both_endpoints,
    join_endpoint,
    build_billing_edges,
    add_reverse_edges,
)
from ledgerlake.operators.joins import join_on_id
from ledgerlake.operators.parties import trades
from ledgerlake.schemas import MONTH
from ledgerlake.workspace import ScratchTable


def _materialize_with_count(edges: DataFrame) -> ScratchTable:
    return ScratchTable(edges, "edges", count=F.count("*"))


def _trim_sources_and_sinks(
    edges: DataFrame, graph_keys: Sequence[str]
) -> ScratchTable:
    """Drop the edges of source and sink nodes, repeating while each pass at least halves the edge count."""

    def trim(df: DataFrame) -> ScratchTable:
        by_node = add_reverse_edges(df).groupBy(
            *graph_keys, col("source").alias("node")
        )
        node_flags = by_node.agg(
            (bool_or("is_reversed") & ~bool_and("is_reversed")).alias("kept")
        )
        with ScratchTable(
            node_flags.filter("kept").drop("kept"), "nodes"
        ) as internal_nodes:
            return _materialize_with_count(
                join_both_endpoints(df, internal_nodes.rows, graph_keys).distinct()
            )

    trimmed = trim(edges)
    while trimmed["count"]:
        with trimmed as prev_edges:
            trimmed = trim(prev_edges.rows)
        if 2 * trimmed["count"] > prev_edges["count"]:
            break
    return trimmed


def _spread(state: DataFrame, links: DataFrame, within: Sequence[str]) -> DataFrame:
    """Set each node's hash to the minimum over itself, its predecessors and its ``shortcut``; double the shortcut."""
    node, shortcut = col("node"), col("shortcut")
    extra_edges = [
        {"source": source, "target": node, "way": lit(kind)}
        for kind, source in (("own", node), ("far", shortcut))
    ]
    edges = state.select(*within, explode_variants(extra_edges)).unionByName(
        links, allowMissingColumns=True
    )
    messages = join_endpoint(edges, "source", state.drop("fell"), within).groupBy(
        *within, col("target").alias("node")
    )
    min_hash = F.min("source_hash")
    kind = col("way")
    return messages.agg(
        min_hash.alias("hash"),
        F.min(when(kind == "far", col("source_shortcut"))).alias("shortcut"),
        (min_hash < F.min(when(kind == "own", col("source_hash")))).alias("fell"),
    )


def _propagate_min_hashes(
    edges: DataFrame, graph_keys: Sequence[str], seed: int, max_steps: int
) -> ScratchTable:
    """Find each node's minimum ``upstream`` and ``downstream`` hash, including its own, within ``max_steps``.

    If the result's ``is_moving`` metric is true, propagation has not converged and these may not be the true minima.
    """
    direction_keys = [*graph_keys, "is_reversed"]
    links = add_reverse_edges(edges)
    source, target = map(col, ENDPOINT_COLUMNS)
    predecessors = links.select(
        *direction_keys,
        explode_variants(
            [{"node": target, "by": source}, {"node": source, "by": lit(None)}]
        )
    )
    random_predecessor = min_by(
        "by", when(col("by").isNotNull(), xxhash64(lit(seed), "node", "by"))
    )
    nodes = predecessors.groupBy(*direction_keys, "node").agg(
        coalesce(random_predecessor, "node").alias("shortcut")
    )
    state = ScratchTable(
        nodes.withColumn("hash", xxhash64(lit(seed), "node")), "hashes"
    )
    for _ in range(max_steps):
        with state as prev_state:
            state = ScratchTable(
                _spread(prev_state.rows, links, direction_keys),
                "hashes",
                is_moving=bool_or("fell"),
            )
        if not state["is_moving"]:
            break
    with state:
        hash_aggs = min_by("hash", "is_reversed").alias("upstream"), max_by(
            "hash", "is_reversed"
        ).alias("downstream")
        hashes = state.rows.groupBy(*graph_keys, "node").agg(
            *hash_aggs, bool_or("fell").alias("fell")
        )
        return ScratchTable(hashes, "hashes", is_moving=bool_or("fell"))


def _find_ring_merges(hashes: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Return the nodes known from ``hashes`` to share a ring, with their minimum node id as ``ring_id``."""
    members = hashes.filter(col("upstream") == col("downstream"))
    components = members.groupBy("upstream", *graph_keys).agg(
        F.min("node").alias("ring_id"), F.count("*").alias("size")
    )
    merged = join_on_id(
        members, components.filter(col("size") > 1), ["upstream", *graph_keys], "inner"
    )
    return merged.select(*graph_keys, "node", "ring_id")


def _relabel_merged_nodes(
    df: DataFrame, column: str, merges: DataFrame, graph_keys: Sequence[str]
) -> DataFrame:
    """Replace each merged node in ``column`` with its component's representative."""
    mapping = merges.select(
        *graph_keys, col("node").alias(column), col("ring_id").alias("merged")
    )
    return (
        join_on_id(df, mapping, [column, *graph_keys])
        .withColumn(column, coalesce("merged", column))
        .drop("merged")
    )


def _filter_unresolved_edges(
    edges: DataFrame, hashes: ScratchTable, merges: DataFrame, graph_keys: Sequence[str]
) -> DataFrame:
    """Return the edges that may belong to a ring that is not yet fully resolved."""
    if hashes["is_moving"]:
        for endpoint in ENDPOINT_COLUMNS:
            edges = _relabel_merged_nodes(edges, endpoint, merges, graph_keys)
        return edges.filter(col("source") != col("target"))
    unresolved_nodes = hashes.rows.filter(col("upstream") != col("downstream"))
    subgraphs = unresolved_nodes.select(
        *graph_keys, "node", struct("upstream", "downstream").alias("part")
    )
    return (
        join_both_endpoints(edges, subgraphs, graph_keys)
        .filter(col("source_part") == col("target_part"))
        .select(*graph_keys, *ENDPOINT_COLUMNS)
    )


def find_rings(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Return ``node``, ``ring_id`` and ``ring_size`` for all ring members in the graphs keyed by ``graph_keys``."""
    pending = _trim_sources_and_sinks(
        edges.select(*graph_keys, *ENDPOINT_COLUMNS), graph_keys
    )
    members = None
    step_multiplier = 1
    for seed in count():
        max_steps = step_multiplier * (pending["count"].bit_length() + 2)
        with pending as active_edges, _propagate_min_hashes(
            active_edges.rows, graph_keys, seed, max_steps
        ) as hashes:
            merges = ScratchTable(_find_ring_merges(hashes.rows, graph_keys), "rings")
            unresolved = _materialize_with_count(
                _filter_unresolved_edges(
                    active_edges.rows, hashes, merges.rows, graph_keys
                )
            )
        if members:
            with members as prev_members, merges as new_members:
                combined = _relabel_merged_nodes(
                    prev_members.rows, "ring_id", new_members.rows, graph_keys
                ).unionByName(new_members.rows)
                merges = ScratchTable(combined.distinct(), "rings")
        members = merges
        with unresolved:
            if not unresolved["count"]:
                break
            pending = _trim_sources_and_sinks(unresolved.rows, graph_keys)
        # Allow more steps to converge when contraction removes fewer than half of the edges.
        if hashes["is_moving"] and 2 * pending["count"] > active_edges["count"]:
            step_multiplier *= 2
    ring_sizes = members.rows.groupBy("ring_id", *graph_keys).agg(
        F.count("*").alias("ring_size")
    )
    return join_on_id(members.rows, ring_sizes, ["ring_id", *graph_keys], "inner")


def find_trading_rings(invoices: DataFrame) -> DataFrame:
    """Find groups of businesses strongly connected by invoices with the same month and exact amount."""
    edges = build_billing_edges(trades(invoices)).withColumn(
        MONTH, truncate_to_month("issue_date")
    )
    return find_rings(edges, [MONTH, "amount_usd"]).withColumnRenamed(
        "node", "business_id"
    )

"""Shared graph utilities. Edges have ``source`` and ``target`` columns; nodes have a ``node`` column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit

from ledgerlake.functions.rows import explode_variants
from ledgerlake.operators.joins import join_on_id

ENDPOINT_COLUMNS = ("source", "target")


def build_billing_edges(invoices: DataFrame) -> DataFrame:
    """Convert each invoice to an edge from its issuer to its receiver."""
    return invoices.withColumnsRenamed({"issuer_id": "source", "receiver_id": "target"})


def to_undirected(edges: DataFrame) -> DataFrame:
    """Return deduplicated undirected edges with the lower id as the source, dropping self-loops."""
    non_loop_edges = edges.filter(col("source") != col("target"))
    return non_loop_edges.select(
        least(*ENDPOINT_COLUMNS).alias("source"),
        greatest(*ENDPOINT_COLUMNS).alias("target"),
    ).distinct()


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, flagging the reversed copy with ``is_reversed``."""
    source, target = map(col, ENDPOINT_COLUMNS)
    directions = [
        {"source": source, "target": target, "is_reversed": lit(False)},
        {"source": target, "target": source, "is_reversed": lit(True)},
    ]
    return edges.select(
        *edges.drop(*ENDPOINT_COLUMNS).columns, explode_variants(directions)
    )


def join_endpoint(
    edges: DataFrame, endpoint: str, nodes: DataFrame, graph_keys: Sequence[str] = ()
) -> DataFrame:
    """Inner join ``nodes`` on one endpoint of the edges, adding node attributes as ``<endpoint>_<column>``.

    ``graph_keys`` lists additional join keys, for tables that hold multiple independent graphs.
    """
    renames = {
        name: f"{endpoint}_{name}" for name in nodes.columns if name not in graph_keys
    } | {"node": endpoint}
    return join_on_id(
        edges, nodes.withColumnsRenamed(renames), [endpoint, *graph_keys], "inner"
    )


def join_both_endpoints(
    edges: DataFrame, nodes: DataFrame, graph_keys: Sequence[str] = ()
) -> DataFrame:
    """Apply ``join_endpoint`` to both the source and the target."""
    return join_endpoint(
        join_endpoint(edges, "source", nodes, graph_keys), "target", nodes, graph_keys
    )


def resolve_merged_labels(nodes: DataFrame, merges: Sequence[DataFrame]) -> DataFrame:
    """Add each node's final ``label`` after applying a sequence of (``node``, ``label``) merge mappings.

    A node missing from a mapping keeps its label. Each mapping is smaller than the previous one, so they
    are resolved in reverse order.
    """
    resolved = None
    for mapping in reversed([nodes.withColumn("label", col("node")), *merges]):
        if resolved is not None:
            final_labels = resolved.select(
                col("node").alias("label"), col("label").alias("final")
            )
            mapping = join_on_id(mapping, final_labels, "label").withColumn(
                "label", coalesce("final", "label")
            )
        resolved = mapping.drop("final")
    return resolved

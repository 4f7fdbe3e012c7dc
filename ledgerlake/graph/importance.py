"""PageRank over the payment graph, with edges from invoice receivers to issuers.

Flows are partitioned by payer once and cached, so each iteration shuffles only partial sums per business.
To handle skew, a payer with too many payees for one task has its flows sharded and its score replicated
to each shard. Scores are checkpointed every few iterations, which bounds recomputation after executor loss.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, pmod, sequence

from ledgerlake.functions.money import amount_total, total
from ledgerlake.graph.network import join_both_endpoints, add_reverse_edges
from ledgerlake.operators.parties import trades
from ledgerlake.session import (
    SHUFFLE_PARTITIONS,
    default_settings,
    shuffle_partitions,
    tasks_for,
)
from ledgerlake.workspace import ScratchTable, materialize

FLOWS_PER_TASK = 2_000_000
MAX_FLOWS_PER_SHARD = 100_000
STEPS_PER_PASS = 10


def _build_transition_weights(
    invoices: DataFrame, max_flows_per_shard: int
) -> ScratchTable:
    """Build payer-to-payee edges, each with its transition weight (``share``) and payer ``shard``."""
    grouped_trades = trades(invoices).groupBy(
        col("receiver_id").alias("source"), col("issuer_id").alias("target")
    )
    edges = materialize(grouped_trades.agg(amount_total().alias("amount")), "pairs")
    is_outgoing = ~col("is_reversed")
    businesses = (
        add_reverse_edges(edges)
        .groupBy(col("source").alias("node"))
        .agg(
            total("amount", is_outgoing).cast("double").alias("paid"),
            (count_if(is_outgoing) / max_flows_per_shard + 1)
            .cast("int")
            .alias("shards"),
        )
    )
    flows = join_both_endpoints(edges, businesses).select(
        "source",
        pmod(F.hash("target"), "source_shards").alias("shard"),
        "target",
        "target_shards",
        (col("amount").cast("double") / col("source_paid")).alias("share"),
    )
    # Zero-weight self-loops keep businesses with no incoming edges in the result of every iteration.
    self_loops = businesses.select("node", lit(0), "node", "shards", lit(0.0))
    return ScratchTable(
        flows.union(self_loops),
        "flows",
        count=count("*"),
        is_sharded=F.max("target_shards") > 1,
    )


def compute_business_pagerank(
    invoices: DataFrame,
    damping: float = 0.85,
    tolerance: float = 2e-4,
    max_flows_per_shard: int = MAX_FLOWS_PER_SHARD,
) -> DataFrame:
    """Compute each trading business's PageRank (``importance``) to a relative error of about ``tolerance``.

    Redistributing the score of dangling nodes (businesses without payees) scales all scores equally, so
    the iterations skip it and the final scores are normalized to sum to 1 instead.
    """
    if not 0 < damping < 1:
        raise ValueError(f"damping must lie between 0 and 1, got {damping}")
    # The error decays by this factor per pass, so the change in one pass estimates the remaining error.
    decay = damping**STEPS_PER_PASS
    convergence_threshold = tolerance * (1 - decay) / decay

    spark = invoices.sparkSession
    transitions = _build_transition_weights(invoices, max_flows_per_shard)
    shuffle_conf = {
        SHUFFLE_PARTITIONS: str(tasks_for(spark, transitions["count"], FLOWS_PER_TASK))
    }
    with transitions, default_settings(spark, shuffle_conf):
        join_keys = ["source", "shard"] if transitions["is_sharded"] else ["source"]
        # Match the partition count of the shuffled scores, or the join would reshuffle the flows.
        flows = transitions.rows.repartition(
            shuffle_partitions(spark), *join_keys
        ).persist()
        nodes = flows.select(
            col("target").alias("source"), col("target_shards").alias("shards")
        ).distinct()

        def update_scores(scores: DataFrame, _: int) -> DataFrame:
            if "shard" in join_keys:
                scores = scores.withColumn(
                    "shard", explode(sequence(lit(0), col("shards") - 1))
                )
            contributions = flows.join(scores.hint("shuffle_hash"), join_keys)
            return contributions.groupBy(col("target").alias("source")).agg(
                F.max("target_shards").alias("shards"),
                (1 - damping + damping * F.sum(col("share") * col("score"))).alias(
                    "score"
                ),
            )

        try:
            state = ScratchTable(nodes.withColumn("score", lit(1.0)), "scores")
            while True:
                with state as prev_state:
                    prev_scores = prev_state.rows.select(
                        "source", col("score").alias("before")
                    )
                    updated = reduce(
                        update_scores, range(STEPS_PER_PASS), prev_state.rows
                    ).join(prev_scores, "source")
                    max_change = F.max(F.abs(col("before") / col("score") - 1))
                    state = ScratchTable(
                        updated, "scores", change=max_change, sum=F.sum("score")
                    )
                if state["change"] is None or state["change"] <= convergence_threshold:
                    break
        finally:
            flows.unpersist()
    importance = col("score") / lit(state["sum"])
    return state.rows.select(
        col("source").alias("business_id"), importance.alias("importance")
    )

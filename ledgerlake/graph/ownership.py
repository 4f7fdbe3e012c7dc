"""Identify corporate groups by resolving each business to its ultimate owner."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    least,
    lit,
    struct,
    when,
)

from ledgerlake.functions.money import amount_total
from ledgerlake.operators.enrichment import current_profiles, with_party_attributes
from ledgerlake.operators.joins import join_on_id
from ledgerlake.operators.parties import explode_non_null_parties
from ledgerlake.operators.summary import role_totals
from ledgerlake.workspace import ScratchTable


def _double_paths(paths: DataFrame) -> DataFrame:
    """Run one pointer-jumping step, extending each business's path with that of its current ancestor.

    ``near`` and ``far`` are the minimum ids in the two halves of a path. Once they are equal for every
    such ancestor, those paths lie entirely within cycles and contain each cycle's minimum id.
    """
    ancestor_paths = paths.select(
        col("customer_id").alias("ancestor"), struct(*paths.columns[1:]).alias("next")
    )
    reached_root = coalesce("next.at_top", lit(True))
    return join_on_id(paths, ancestor_paths, "ancestor").select(
        "customer_id",
        coalesce("next.ancestor", "ancestor").alias("ancestor"),
        least("near", "far").alias("near"),
        least("next.near", "next.far").alias("far"),
        reached_root.alias("at_top"),
        (reached_root | (col("next.near") == col("next.far"))).alias("is_settled"),
    )


def find_ultimate_owners(profiles: DataFrame) -> DataFrame:
    """Return the ``owner_id`` of each business with a parent: its root ancestor, or a cycle's minimum id.

    Path lengths double on each iteration, so a chain of depth d takes about log2(d) iterations.
    """
    business_id = col("customer_id")
    parent_id = col("parent_id")
    initial_paths = (
        current_profiles(profiles, "parent_id")
        .filter(parent_id.isNotNull())
        .select(
            business_id,
            parent_id.alias("ancestor"),
            business_id.alias("near"),
            parent_id.alias("far"),
        )
        .withColumn("at_top", lit(False))
    )
    paths = ScratchTable(initial_paths, "paths", unsettled=count("*"))
    while paths["unsettled"]:
        with paths as prev_paths:
            paths = ScratchTable(
                _double_paths(prev_paths.rows),
                "paths",
                unsettled=count_if(~col("is_settled")),
            )
    owner_id = when(col("at_top"), col("ancestor")).otherwise(col("far"))
    return paths.rows.select(business_id, owner_id.alias("owner_id"))


def summarize_corporate_groups(invoices: DataFrame, profiles: DataFrame) -> DataFrame:
    """Aggregate the trading member count, invoice totals and intra-group amount per ultimate owner."""
    invoices_with_owners = with_party_attributes(
        invoices, find_ultimate_owners(profiles)
    )
    issuer_owner = coalesce("issuer_owner_id", "issuer_id")
    receiver_owner = coalesce("receiver_owner_id", "receiver_id")
    is_issuer = col("is_issuer")
    return (
        explode_non_null_parties(invoices_with_owners)
        .groupBy(
            when(is_issuer, issuer_owner).otherwise(receiver_owner).alias("owner_id")
        )
        .agg(
            count_distinct("business_id").alias("member_count"),
            *role_totals(),
            amount_total(is_issuer & (issuer_owner == receiver_owner)).alias(
                "internal_amount"
            ),
        )
    )

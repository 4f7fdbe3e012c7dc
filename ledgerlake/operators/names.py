"""Find customers whose names are within edit distance 1, without pairwise comparison.

A name's deletion variants (``stem``) are the name itself and each single-character deletion. Two names are

- one substitution apart, or equal, if deleting the same position gives the same variant;
- one insertion apart if one is a deletion variant of the other.

The variants serve as blocking keys, and similar customers with lower ids are found with running
counts in each block. The cost stays linear even when a third of all customers share one name.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    left,
    length,
    lit,
    sequence,
    substr,
    when,
    xxhash64,
)

from ledgerlake.functions.text import ascii_lower, collapse_spaces
from ledgerlake.operators.joins import join_on_id
from ledgerlake.operators.running import (
    count_before,
    min_before,
    with_running_aggregates,
)
from ledgerlake.workspace import materialize

# Sentinel position meaning no deletion; character positions are 1-based.
_FULL_NAME_SLOT = 0


def _deletion_variant() -> Column:
    position = col("position")
    return concat(left("name", position - 1), substr("name", position + 1))


def _find_candidate_names(normalized: DataFrame) -> DataFrame:
    """Return each distinct candidate name with its lowest id and the positions whose variant another name may share.

    Variants are shuffled as hashes. A collision only passes an extra candidate to the exact blocking step.
    """
    distinct_names = normalized.groupBy("name").agg(
        F.min("customer_id").alias("first_id"), (count("*") > 1).alias("repeats")
    )
    names = materialize(distinct_names, "names")
    variants = names.withColumn(
        "position", explode(sequence(lit(_FULL_NAME_SLOT), length("name")))
    ).select("first_id", "position", xxhash64(_deletion_variant()).alias("stem_hash"))
    # A variant has at most one distinct name per position and character, which bounds the window partition size.
    variant_window = Window.partitionBy("stem_hash")
    position = col("position")
    positions = (
        variants.withColumn(
            "is_shared",
            F.min("first_id").over(variant_window)
            < F.max("first_id").over(variant_window),
        )
        .filter("is_shared")
        .groupBy("first_id")
        # At most one entry per character of the name, and none if only the full name is shared.
        .agg(
            collect_list(when(position != _FULL_NAME_SLOT, position)).alias("positions")
        )
    )
    # A null id never matches in the join, so those names cannot be ruled out and are kept.
    is_candidate = (
        col("repeats") | col("positions").isNotNull() | col("first_id").isNull()
    )
    return (
        names.join(positions, "first_id", "left").filter(is_candidate).drop("repeats")
    )


def _explode_blocking_keys(normalized: DataFrame) -> DataFrame:
    """Return one row per customer and blocking key (``stem``, ``slot``).

    Slot 0 holds customers whose name equals the variant or is one character longer. Slot p holds
    customers whose name yields the variant when position p is deleted.
    """
    name_hash = xxhash64("name")
    candidates = _find_candidate_names(normalized).withColumn("name_hash", name_hash)
    customers = join_on_id(
        normalized.withColumn("name_hash", name_hash),
        candidates,
        ["name_hash", "name"],
        "inner",
    )
    positions = array_append(coalesce("positions", array()), _FULL_NAME_SLOT)
    position, one = col("position"), lit(1)
    # Deleting either letter of "ll" gives the same variant, which must appear in slot 0 only once.
    is_duplicate_variant = (position > 1) & (
        substr("name", position, one) == substr("name", position - 1, one)
    )
    slots = when(is_duplicate_variant, array(position)).otherwise(
        array_distinct(array(position, lit(_FULL_NAME_SLOT)))
    )
    return customers.withColumn("position", explode(positions)).select(
        "customer_id",
        "first_id",
        (position == _FULL_NAME_SLOT).alias("is_whole"),
        _deletion_variant().alias("stem"),
        explode(slots).alias("slot"),
    )


def similar_customer_names(customers: DataFrame) -> DataFrame:
    """Return customers whose name is similar to a lower-id customer's, with the lowest matching id and match count.

    Comparison ignores ASCII case and leading, trailing and repeated spaces.
    """
    name = collapse_spaces(ascii_lower(col("customer_name")))
    normalized = customers.select("customer_id", name.alias("name")).filter(
        col("name") != ""
    )
    customer_id = col("customer_id")
    is_full_name = col("is_whole")
    running_aggregates = {
        "all_before": count_before(),
        "whole_before": count_before(is_full_name),
        "lowest": min_before(customer_id),
        "lowest_whole": min_before(when(is_full_name, customer_id)),
    }
    entries = with_running_aggregates(
        materialize(_explode_blocking_keys(normalized), "stems"),
        ["stem", "slot"],
        ["customer_id"],
        running_aggregates,
    )

    # Two longer names in slot 0 may be two edits apart, so they only match names equal to the variant.
    is_longer = (col("slot") == _FULL_NAME_SLOT) & ~is_full_name
    match_count = F.sum(
        when(is_longer, col("whole_before")).otherwise(col("all_before"))
    )
    # Identical names also match in every substitution slot, but must be counted only once.
    overcount = count_if(col("slot") != _FULL_NAME_SLOT) * F.max(
        when(is_full_name, col("whole_before"))
    )
    matches = entries.groupBy("customer_id", "first_id").agg(
        F.min(when(is_longer, col("lowest_whole")).otherwise(col("lowest"))).alias(
            "similar_to_id"
        ),
        (match_count - overcount).alias("similar_count"),
    )
    distance = (col("similar_to_id") != col("first_id")).cast("int")
    return matches.filter(col("similar_to_id").isNotNull()).select(
        "customer_id", "similar_to_id", distance.alias("edit_distance"), "similar_count"
    )

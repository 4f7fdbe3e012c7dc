"""A splitting tree that deals exact quotas out to shards, in SQL expressions alone.

A node stands for a range of shards and holds, for each source, a range of that source's draws. Halving the node
gives the left half its share of all draws, composed as if they were taken from an urn without replacement: a
multivariate hypergeometric draw. The shards thus end up as a global shuffle would leave them, but every node is
split on its own and no row per draw is ever sorted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    call_function,
    ceil,
    col,
    collect_list,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ledgerlake.functions.rows import build_struct

SOURCES_PER_TREE = 256
_LEVELS_PER_STAGE = 6
# Counts further than this many standard deviations from the mean are less likely than a double can express.
_REACH = 10


def _hash_to_uniform(*key: Column) -> Column:
    return shiftrightunsigned(xxhash64(*key), 11) / float(2**53)


def sample_hypergeometric(
    population: Column, marked: Column, draws: Column, seed: Column
) -> Column:
    """How many of ``marked`` items are among ``draws`` items of ``population``; a function of ``seed``.

    The possible counts are visited in order, each weighted by its ratio to the one before, and one is kept by
    weighted reservoir sampling.
    """
    share = marked / greatest(population, lit(1))
    left_over = 1 - draws / greatest(population, lit(1))
    mean = draws * share
    reach = _REACH * (sqrt(draws * share * (1 - share) * left_over) + 2)
    lowest = greatest(lit(0), draws + marked - population, floor(mean - reach))
    highest = least(marked, draws, ceil(mean + reach))

    def visit(state: Column, count: Column) -> Column:
        total = state.total + state.weight
        ratio = (
            (marked - count)
            / (count + 1)
            * (draws - count)
            / (population - marked - draws + count + 1)
        )
        kept = when(
            _hash_to_uniform(seed, count) * total < state.weight, count
        ).otherwise(state.kept)
        return build_struct(weight=state.weight * ratio, total=total, kept=kept)

    start = build_struct(weight=lit(1.0), total=lit(0.0), kept=lowest)
    return aggregate(sequence(lowest, highest), start, visit, lambda state: state.kept)


def _split_shard_range(seed: int) -> Column:
    """Generator: the children of the node in ``first_shard``, ``shards`` and ``ranges`` that hold any draw."""
    first_shard = col("first_shard")
    shards = col("shards")
    ranges = col("ranges")
    node = xxhash64(lit(seed), first_shard, shards, ranges[0].source_id)
    left_shards = shiftright(shards, 1)
    population = aggregate(
        ranges.draws, lit(0).cast("long"), lambda total, draws: total + draws
    )
    # Rounding at random keeps the remainders of different trees from piling up in the same shards.
    left_draws = call_function(
        "div", population * left_shards + pmod(node, shards), shards
    )

    def draw(urn: Column, source: Column) -> Column:
        count = sample_hypergeometric(
            urn.population, source.draws, urn.wanted, xxhash64(node, source.source_id)
        )

        def after(drawn: Column) -> Column:
            counts = array_append(urn.counts, drawn)
            return build_struct(
                population=urn.population - source.draws,
                wanted=urn.wanted - drawn,
                counts=counts,
            )

        # Passed through an array of one, the count is computed once for both of its uses.
        return transform(array(count), after)[0]

    def head(part: Column, count: Column) -> Column:
        return part.withField("draws", count)

    def tail(part: Column, count: Column) -> Column:
        return part.withField("first", part.first + count).withField(
            "draws", part.draws - count
        )

    def children(urn: Column) -> Column:
        left, right = (
            F.filter(zip_with(ranges, urn.counts, cut), lambda p: p.draws > 0)
            for cut in (head, tail)
        )
        both = array(
            build_struct(first_shard=first_shard, shards=left_shards, ranges=left),
            build_struct(
                first_shard=first_shard + left_shards,
                shards=shards - left_shards,
                ranges=right,
            ),
        )
        return F.filter(both, lambda half: size(half.ranges) > 0)

    full = build_struct(
        population=population, wanted=left_draws, counts=array().cast("array<long>")
    )
    return inline(aggregate(ranges, full, draw, children))


def allocate_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Divide each ``source_id``'s ``quota`` of draws among the shards.

    One row per ``shard`` and source that it draws from, with the source's ``quota``: the shard gets the ``draws``
    from number ``first`` on. A source's ranges are disjoint and cover its quota exactly.

    Source ids count from 0. Each ``SOURCES_PER_TREE`` of them share a tree, which bounds the size of a node, and a
    tree gives all shards the same number of draws to within one.
    """
    whole = struct(
        "source_id",
        "quota",
        lit(0).cast("long").alias("first"),
        col("quota").alias("draws"),
    )
    trees = quotas.filter(col("quota") > 0).groupBy(
        floor(col("source_id") / SOURCES_PER_TREE)
    )
    nodes = trees.agg(sort_array(collect_list(whole)).alias("ranges")).select(
        lit(0).cast("long").alias("first_shard"),
        lit(shards).cast("long").alias("shards"),
        "ranges",
    )
    halves = _split_shard_range(seed)
    cores = quotas.sparkSession.sparkContext.defaultParallelism
    for level in range(1, (shards - 1).bit_length() + 1):
        nodes = nodes.select(halves)
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(min(2**level, cores), "first_shard")
    return nodes.select(col("first_shard").alias("shard"), inline("ranges"))

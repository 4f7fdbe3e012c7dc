"""Compute exact percentiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from ledgerlake.operators.running import with_running_aggregates, sum_all, sum_before


def exact_percentiles(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[str],
    percentiles: Mapping[str, int],
    *aggregates: Column,
    weight: Column | None = None,
) -> DataFrame:
    """Return one row per group with the named percentiles of ``order_by[0]`` and any additional ``aggregates``.

    The remaining ``order_by`` columns break ties. Uses the nearest-rank method: percentile p of n values is
    the value at rank ceil(n * p / 100). Spark's built-in ``percentile`` would hold a group's values in one buffer.
    If given, ``weight`` is the frequency of each row's value.
    """
    weight = lit(1) if weight is None else weight
    ranked = with_running_aggregates(
        df,
        group_keys,
        order_by,
        {"_before": sum_before(weight), "_size": sum_all(weight)},
    )
    percentile_columns = [
        F.max(
            when(col("_before") * 100 < col("_size") * percent, col(order_by[0]))
        ).alias(name)
        for name, percent in percentiles.items()
    ]
    return ranked.groupBy(*group_keys).agg(*aggregates, *percentile_columns)

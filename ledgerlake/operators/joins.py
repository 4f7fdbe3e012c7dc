"""Join helpers for tables with skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bitwise_not, col


def join_on_id(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    where: Column | None = None,
) -> DataFrame:
    """Equi-join a possibly skewed ``df`` with ``lookup``. The first join key must be an integer.

    ``where`` is an additional join condition.

    Spark broadcasts ``lookup`` if its measured size is small. Otherwise adaptive query execution splits
    the skewed partitions of ``df``, but only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. A lookup aggregated by the key, or a ``groupBy`` on
    the key after the join, silently disables this optimization. Joining on the id's bitwise complement
    matches the same rows and gives the join a partitioning that no other operator shares.
    """
    id_column, *other_keys = [on] if isinstance(on, str) else on
    left, right = (
        side.withColumn("_join_id", bitwise_not(id_column)) for side in (df, lookup)
    )
    key_aliases = {key: f"_lookup_{key}" for key in ("_join_id", *other_keys)}
    conditions = [col(key) == col(alias) for key, alias in key_aliases.items()] + (
        [] if where is None else [where]
    )
    joined = left.join(
        right.drop(id_column).withColumnsRenamed(key_aliases), conditions, how
    )
    return joined.drop("_join_id", *key_aliases.values())


def prune_lookup(lookup: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``lookup`` with a semi join on all columns of ``keys``.

    A left join can broadcast only its right side, so joining a micro-batch with a large lookup would
    shuffle the lookup on every batch. Here Spark broadcasts ``keys`` if it is small and only scans the lookup.
    """
    return lookup.join(keys.distinct(), keys.columns, "left_semi")

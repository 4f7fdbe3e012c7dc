"""Helpers for reshaping rows."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat_ws,
    inline,
    lit,
    max_by,
    nullif,
    struct,
    when,
)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression in the mapping with its key."""
    return [expr.alias(name) for name, expr in columns.items()]


def build_struct(**fields: Column) -> Column:
    """Build a struct with the given fields."""
    return struct(*alias_columns(fields))


def explode_variants(projections: Iterable[Mapping[str, Column]]) -> Column:
    """Explode each row into one row per projection, so that all projections share a single scan."""
    return inline(
        array(*(struct(*alias_columns(projection)) for projection in projections))
    )


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, or null if none are."""
    names = concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
    return nullif(names, lit(""))


def values_at_max(order_by: str, columns: Iterable[str]) -> list[Column]:
    """Aggregate each column to its value in the row with the highest ``order_by``. Tied rows must be identical.

    Separate numeric and timestamp columns can use hash aggregation, whereas a struct requires a sort.
    """
    return [max_by(name, order_by).alias(name) for name in columns]

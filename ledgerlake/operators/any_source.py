"""Join invoices to a source with any schema, using caller-defined join keys and features."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, coalesce, col, explode_outer, lit
from pyspark.sql.types import ArrayType

from ledgerlake.functions.rows import alias_columns
from ledgerlake.operators.joins import join_on_id


def join_source(
    invoices: DataFrame,
    source: DataFrame,
    key_expr: Column,
    on: str | Sequence[str],
    features: Mapping[str, Column],
    *,
    defaults: Mapping[str, object] | None = None,
    unique: bool = False,
) -> DataFrame:
    """Enrich each row of ``invoices`` with ``features`` aggregated from its matching source records.

    ``key_expr`` evaluates to a record's join key, or an array of zero or more keys; a record counts once per distinct
    key. Keys are matched against the ``on`` column. For a composite key, use a struct with one field per column. Null
    and unmatched keys are ignored.

    ``features`` are aggregates over the source's columns. The source is aggregated to one row per key before the join,
    so invoices and amounts are never duplicated. Null features, e.g. for unmatched rows, are filled from ``defaults``.

    Set ``unique`` only if each key has at most one row in ``invoices``; it skips the shuffle that splits skewed keys.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if conflicting_columns := set(features) & set(invoices.columns):
        raise ValueError(
            f"the invoices already have the columns {sorted(conflicting_columns)}"
        )
    is_array = isinstance(source.select(key_expr).schema[0].dataType, ArrayType)
    # With a plain explode, Spark would evaluate the key expression again to filter out empty arrays.
    keyed = source.withColumn(
        "_key", explode_outer(array_distinct(key_expr)) if is_array else key_expr
    )
    aggregated = (
        keyed.filter(col("_key").isNotNull())
        .groupBy("_key")
        .agg(*alias_columns(features))
    )
    features_by_key = aggregated.select(
        "_key" if isinstance(on, str) else "_key.*", *features
    ).toDF(*join_keys, *features)

    has_integer_key = all(
        dict(df.dtypes)[join_keys[0]] in ("int", "bigint")
        for df in (invoices, features_by_key)
    )
    joined = (
        join_on_id(invoices, features_by_key, join_keys)
        if has_integer_key and not unique
        else invoices.join(features_by_key, join_keys, "left")
    )
    filled_features = {
        name: coalesce(name, lit(value)) for name, value in (defaults or {}).items()
    }
    return joined.withColumns(filled_features).select(*invoices.columns, *features)

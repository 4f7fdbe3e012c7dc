"""Skew-resistant running totals, lag/lead and as-of values.

A window function sends each group to one task, which becomes a straggler when one business holds a third of the
table. ``with_running_aggregates`` returns the same results without that bottleneck:

1. Use a bounded sample to pick boundaries that split oversized groups into slices.
2. Apply the window within each slice.
3. Aggregate each slice to one row, apply the window over those rows, and join the result back
   to add the contribution from the rest of the group.

The sample only affects partitioning; any boundaries give the same result. The input is scanned
twice: once for the sample and once for the shuffle shared by steps 2 and 3.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    from_json,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    rand,
    size,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from ledgerlake.functions.rows import explode_variants
from ledgerlake.session import shuffle_partitions
from ledgerlake.workspace import ScratchTable

MIN_SLICE_ROWS_SETTING = "spark.ledgerlake.minSliceRows"
MIN_SLICE_ROWS = 10_000
MAX_SLICE_BOUNDARIES = 32_768
SAMPLES_PER_SLICE = 16
# Enough samples to split one task's rows into 64 slices.
SAMPLES_PER_TASK = 1024

_AFTER_CUT, _BEFORE_FIRST_CUT, _ON_CUT = _SLICE_KINDS = range(3)
_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


class WindowFrame(Enum):
    """The rows of a group to aggregate, relative to the current row."""

    BEFORE = auto()
    AFTER = auto()
    ALL = auto()


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate that supports partial aggregation; ``merge`` combines partial results, ignoring nulls."""

    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    value: Column
    span: WindowFrame


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left, lit(0)) + coalesce(right, lit(0))


def sum_before(value: Column) -> MergeableAggregate:
    """Sum ``value`` over the group's preceding rows, or return zero if there are none."""
    return MergeableAggregate(F.sum, _null_safe_add, value, WindowFrame.BEFORE)


def count_before(condition: Column | None = None) -> MergeableAggregate:
    """Count the group's preceding rows, optionally filtered by ``condition``."""
    return sum_before(lit(1) if condition is None else condition.cast("int"))


def sum_all(value: Column) -> MergeableAggregate:
    """Sum ``value`` over the whole group."""
    return MergeableAggregate(F.sum, _null_safe_add, value, WindowFrame.ALL)


def count_all() -> MergeableAggregate:
    """Count all rows in the group."""
    return sum_all(lit(1))


def min_before(value: Column) -> MergeableAggregate:
    """Take the minimum non-null value over the group's preceding rows."""
    return MergeableAggregate(F.min, least, value, WindowFrame.BEFORE)


def max_before(value: Column) -> MergeableAggregate:
    """Take the maximum non-null preceding value. Acts as ``lag`` on a struct that starts with the sort columns."""
    return MergeableAggregate(F.max, greatest, value, WindowFrame.BEFORE)


def min_after(value: Column) -> MergeableAggregate:
    """Take the minimum non-null following value. Acts as ``lead`` on a struct that starts with the sort columns."""
    return MergeableAggregate(F.min, least, value, WindowFrame.AFTER)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, MergeableAggregate],
    *,
    ties: bool = False,
) -> DataFrame:
    """Add one column per aggregate, over a window partitioned by ``keys`` and sorted ascending by ``order_by``.

    ``order_by`` must be unique within each group. With ``ties=True`` it must instead be a single integer column
    whose values may repeat; tied rows neither precede nor follow one another.
    """
    sort_key = struct(
        struct(*keys or [lit(0)]).alias("group"), struct(*order_by).alias("position")
    )
    # Make every field nullable to match the boundary schema, so comparisons need no extra casts.
    sort_key = sort_key.cast(df.select(sort_key).dtypes[0][1])
    boundaries = _compute_slice_boundaries(df.select(sort_key.alias("point")))
    if boundaries is None:
        windowed = _apply_window_aggregates(df, keys, order_by, aggregates, ties)
        return _merge_partial_aggregates(
            windowed, aggregates, {name: lit(None) for name in aggregates}
        )

    sliced = _with_slice_id(df, sort_key, *boundaries)
    partition_keys = [*keys, "_slice"]
    if ties:
        # Rows tied on a boundary neither precede nor follow one another, so they can be salted across partitions.
        salt = pmod(xxhash64(*df.columns), lit(MAX_SLICE_BOUNDARIES))
        sliced = sliced.withColumn(
            "_spread", when(col("_slice") % len(_SLICE_KINDS) == _ON_CUT, salt)
        )
        partition_keys.append("_spread")
    sliced = _repartition_for_reuse(sliced, partition_keys)
    windowed = _apply_window_aggregates(
        sliced, partition_keys, order_by, aggregates, ties
    )
    # There are at most three slices per boundary, which bounds the broadcast size.
    joined = windowed.join(
        broadcast(_compute_cross_slice_aggregates(sliced, keys, aggregates)),
        "_slice",
        "left",
    )
    cross_slice_values = {name: col("_carry")[name] for name in aggregates}
    return _merge_partial_aggregates(joined, aggregates, cross_slice_values).drop(
        "_slice", "_spread", "_carry"
    )


def _repartition_for_reuse(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition ``df`` by ``keys`` so that all downstream branches can reuse the shuffle.

    Spark reuses an exchange only if it is identical in each branch after predicate pushdown and column pruning.
    This filter is always true, but it is nondeterministic and references every column, which blocks both.
    """
    return df.repartition(*keys).filter(
        (spark_partition_id() >= 0) | to_json(struct("*")).isNull()
    )


def _window(
    keys: Sequence[str | Column],
    order_by: Sequence[str],
    frame: WindowFrame,
    ties: bool,
) -> WindowSpec:
    group_window = Window.partitionBy(*keys)
    if frame is WindowFrame.ALL:
        return group_window.orderBy(*order_by).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    # Spark evaluates frames that end at "unbounded following" in quadratic time; reverse the sort order instead.
    ordered_window = group_window.orderBy(
        *(desc(name) if frame is WindowFrame.AFTER else asc(name) for name in order_by)
    )
    frame_between = ordered_window.rangeBetween if ties else ordered_window.rowsBetween
    return frame_between(Window.unboundedPreceding, -1)


def _apply_window_aggregates(
    df: DataFrame,
    keys: Sequence[str | Column],
    order_by: Sequence[str],
    aggregates: Mapping[str, MergeableAggregate],
    ties: bool,
) -> DataFrame:
    return df.withColumns(
        {
            name: agg.aggregate(agg.value).over(_window(keys, order_by, agg.span, ties))
            for name, agg in aggregates.items()
        }
    )


def _compute_slice_boundaries(sort_keys: DataFrame) -> tuple[Column, int] | None:
    """Return a sorted constant array of slice boundaries and its length, or None if every group fits in one task."""
    # The row count is not known yet, so each task keeps its nth row with a probability that decays as 1 / n. Once
    # the sampling rate is known, the rows whose random draw is below it form a uniform sample.
    observation = Observation()
    row_index = monotonically_increasing_id() % 2**33
    with_random_draw = sort_keys.observe(
        observation, count("*").alias("rows")
    ).withColumn("draw", rand(0))
    with ScratchTable(
        with_random_draw.filter(col("draw") * row_index < SAMPLES_PER_TASK), "sample"
    ) as candidates:
        spark = sort_keys.sparkSession
        row_count = observation.get["rows"]
        rows_per_slice = max(
            int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS))),
            row_count // min(2 * shuffle_partitions(spark), MAX_SLICE_BOUNDARIES),
        )
        if row_count <= rows_per_slice:
            return None
        stride = min(SAMPLES_PER_SLICE, rows_per_slice)
        return _boundaries_from_sample(
            candidates.rows.filter(col("draw") < stride / rows_per_slice), stride
        )


def _boundaries_from_sample(
    sampled_keys: DataFrame, stride: int
) -> tuple[Column, int] | None:
    """Sort a bounded sample and select every ``stride``-th key preceded by at least ``stride`` keys in its group."""
    sorted_sample = sampled_keys.agg(sort_array(collect_list("point")).alias("all"))

    def is_slice_boundary(sort_key: Column, index: Column) -> Column:
        return (index % stride == 0) & (
            get("all", index - stride).group == sort_key.group
        )

    boundaries = sorted_sample.select(
        array_distinct(F.filter("all", is_slice_boundary)).alias("cuts")
    )
    boundaries_json, boundary_count = boundaries.select(
        to_json("cuts", _MICROSECOND_TIMESTAMP_OPTIONS), size("cuts")
    ).first()
    if boundary_count == 0:
        return None
    # Sort again so the boundaries stay valid even if a value changes in the JSON round trip.
    return (
        sort_array(
            from_json(
                lit(boundaries_json),
                ArrayType(sampled_keys.schema["point"].dataType),
                _MICROSECOND_TIMESTAMP_OPTIONS,
            )
        ),
        boundary_count,
    )


def _with_slice_id(
    df: DataFrame, sort_key: Column, boundaries: Column, boundary_count: int
) -> DataFrame:
    """Add ``_slice``, an id that increases in sort order and is null for groups without boundaries."""
    indexed = df.withColumns({"_point": sort_key, "_below": lit(0)})
    sort_key = col("_point")
    lower_bound = col("_below")
    # Binary search, with one projection per step so that it stays within codegen.
    for bit in reversed(range(boundary_count.bit_length())):
        candidate_bound = lower_bound + (1 << bit)
        indexed = indexed.withColumn(
            "_below",
            when(
                get(boundaries, candidate_bound - 1) < sort_key, candidate_bound
            ).otherwise(lower_bound),
        )
    slice_kind = (
        when(get(boundaries, lower_bound) == sort_key, _ON_CUT)
        .when(get(boundaries, lower_bound - 1).group == sort_key.group, _AFTER_CUT)
        .when(get(boundaries, lower_bound).group == sort_key.group, _BEFORE_FIRST_CUT)
    )
    # The generator blocks predicate pushdown, which would inline the search steps into one huge expression.
    return indexed.select(
        *df.columns,
        explode_variants([{"_slice": lower_bound * len(_SLICE_KINDS) + slice_kind}]),
    )


def _compute_cross_slice_aggregates(
    sliced: DataFrame, keys: Sequence[str], aggregates: Mapping[str, MergeableAggregate]
) -> DataFrame:
    """For each slice, aggregate the group's preceding or following slices (all slices for ``WindowFrame.ALL``)."""
    slice_aggregates = (
        sliced.filter(col("_slice").isNotNull())
        .groupBy(*keys, "_slice")
        .agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
    )
    cross_slice_values = [
        agg.aggregate(col(name))
        .over(_window(keys, ["_slice"], agg.span, ties=False))
        .alias(name)
        for name, agg in aggregates.items()
    ]
    return slice_aggregates.select("_slice", *cross_slice_values).select(
        "_slice", struct(*aggregates).alias("_carry")
    )


def _merge_partial_aggregates(
    df: DataFrame,
    aggregates: Mapping[str, MergeableAggregate],
    cross_slice_values: Mapping[str, Column],
) -> DataFrame:
    def merge_partials(name: str, agg: MergeableAggregate) -> Column:
        merge = coalesce if agg.span is WindowFrame.ALL else agg.merge
        return merge(cross_slice_values[name], col(name)).cast(df.schema[name].dataType)

    return df.withColumns(
        {name: merge_partials(name, agg) for name, agg in aggregates.items()}
    )

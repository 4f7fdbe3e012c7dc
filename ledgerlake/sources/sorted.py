"""Tables sorted by key for data skipping: a micro-batch reads only the files and pages that may contain its keys."""

from functools import cached_property, reduce
from itertools import pairwise
from operator import or_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, bool_or, col, floor, lit
from pyspark.sql.types import StructType

from ledgerlake.schemas import FLAG, TEXT, schema
from ledgerlake.sources.batches import BatchTable
from ledgerlake.sources.tables import empty_dataframe
from ledgerlake.workspace import scratch_path

MAX_RANGES = 32
# Keys are grouped into log-scale bins, each spanning 0.1% of their magnitude; 64-bit ids fill at most 90,000 bins.
_BINS_PER_LOG_UNIT = 1000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Perform a semi or anti join using null-safe equality on the join keys."""
    conditions = [col(f"left.{key}").eqNullSafe(col(f"right.{key}")) for key in keys]
    return left.alias("left").join(right.alias("right"), conditions, how)


def _key_range_aggregates(key: Column) -> list[Column]:
    return [
        F.min(key).alias("low"),
        F.max(key).alias("high"),
        bool_or(key.isNull()).alias("has_null"),
    ]


class KeySet:
    """A set of lookup keys, with a few ranges covering the first key column, which must be an integer."""

    def __init__(self, keys_df: DataFrame):
        self._keys = keys_df.distinct()
        self.column = keys_df.columns[0]
        key = col(self.column)
        bin_stats = (
            keys_df.groupBy(floor(asinh(key) * _BINS_PER_LOG_UNIT))
            .agg(*_key_range_aggregates(key))
            .collect()
        )
        self._has_null = any(stats.has_null for stats in bin_stats)
        bin_ranges = sorted(
            (stats.low, stats.high) for stats in bin_stats if not stats.has_null
        )
        gaps = sorted(
            ((left[1], right[0]) for left, right in pairwise(bin_ranges)),
            key=lambda gap: gap[0] - gap[1],
        )
        inner_bounds = sorted(bound for gap in gaps[: MAX_RANGES - 1] for bound in gap)
        bounds = (
            [bin_ranges[0][0], *inner_bounds, bin_ranges[-1][1]] if bin_ranges else []
        )
        self._ranges = list(zip(bounds[::2], bounds[1::2]))

    def may_lie_in(self, stats: Row) -> bool:
        """Return whether data with these ``low``, ``high`` and ``has_null`` statistics may contain any of the keys."""
        overlaps = stats.low is not None and any(
            low <= stats.high and stats.low <= high for low, high in self._ranges
        )
        return overlaps or (stats.has_null and self._has_null)

    def select(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to these keys. Range predicates are pushed down, and Spark broadcasts small key sets."""
        key = col(self.column)
        range_predicates = [key.between(*bounds) for bounds in self._ranges]
        candidates = df.filter(
            reduce(or_, range_predicates, key.isNull() & lit(self._has_null))
        )
        return join_null_safe(candidates, self._keys, self._keys.columns, "left_semi")


class SortedTable:
    """A write-once table, range-partitioned and sorted by ``keys``, with an index of each file's key range."""

    def __init__(
        self, spark: SparkSession, root: str, columns: StructType, keys: list[str]
    ):
        self.spark = spark
        self.root = root
        self.columns = columns
        self._keys = keys
        key_type = columns[keys[0]].dataType
        self._spans = BatchTable(
            spark,
            f"{root}/spans",
            schema(file=TEXT, low=key_type, high=key_type, has_null=FLAG),
        )

    def is_written(self) -> bool:
        """Return whether the table has been fully written."""
        return self._spans.has_batch(0)

    def write(self, df: DataFrame) -> None:
        """Write ``df`` and its file index. Does nothing if the table is already fully written."""
        if not self.is_written():
            sorted_df = (
                df.select(*self.columns.names)
                .repartitionByRange(*self._keys)
                .sortWithinPartitions(*self._keys)
            )
            sorted_df.write.parquet(f"{self.root}/rows", mode="overwrite")
            grouped_by_file = self.read().groupBy(
                col("_metadata.file_name").alias("file")
            )
            self._spans.commit(
                grouped_by_file.agg(*_key_range_aggregates(col(self._keys[0]))), 0
            )

    def read(self, matching: KeySet | None = None) -> DataFrame:
        """Read all rows, or only those with the given keys. Lookups on the first key column skip out-of-range files."""
        paths = [f"{self.root}/rows"]
        if matching is not None and matching.column == self._keys[0]:
            paths = [
                f"{self.root}/rows/{unquote(stats.file)}"
                for stats in self._files
                if matching.may_lie_in(stats)
            ]
        df = (
            self.spark.read.schema(self.columns).parquet(*paths)
            if paths
            else empty_dataframe(self.spark, self.columns)
        )
        return df if matching is None else matching.select(df)

    @cached_property
    def _files(self) -> list[Row]:
        """Key statistics collected to the driver: only one row per file, like Spark's own file listing."""
        return self._spans.read().collect()


def get_or_create_sorted_table(
    df: DataFrame, *keys: str, root: str | None = None
) -> SortedTable:
    """Store ``df`` for lookup by integer ``keys``, under ``root`` (reused across runs) or else in scratch space."""
    table = SortedTable(
        df.sparkSession,
        root or scratch_path(df.sparkSession, "sorted"),
        df.schema,
        list(keys),
    )
    table.write(df)
    return table

"""As-of joins that scale near-linearly even when a key is heavily skewed on both sides."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit

from ledgerlake.operators.joins import join_on_id
from ledgerlake.operators.running import (
    MergeableAggregate,
    count_before,
    with_running_aggregates,
)
from ledgerlake.workspace import ScratchTable

PAGE_SIZE = 32


class VersionedLookup:
    """Point-in-time lookup of a ``value`` per ``id``. Each version is valid from its ``valid_from`` until the next one's.

    Ties on ``valid_from`` are resolved by taking the highest ``serial``.

    A naive range join compares each row with every version of its id. To avoid this, versions are grouped
    into pages under a multi-level index. Each row locates its page with one range join on page start times
    per level. The longest history determines the depth; usually one page and one join are enough.
    """

    def __init__(self, versions: DataFrame, page_size: int = PAGE_SIZE):
        if page_size < 2:
            raise ValueError(f"a page must hold at least 2 versions, got {page_size}")
        numbered = with_running_aggregates(
            versions, ["id"], ["valid_from", "serial"], {"_number": count_before()}
        )
        self._table = ScratchTable(numbered, "versions", last=F.max("_number"))
        self._page_size = page_size
        self._strides = [1]
        while self._strides[0] * page_size <= (self._table["last"] or 0):
            self._strides.insert(0, self._strides[0] * page_size)

    def attach(
        self, df: DataFrame, id_column: str, time_column: str, output_column: str
    ) -> DataFrame:
        """Add ``output_column`` with the value for each row's id as of ``time_column``, or null if there is none."""
        version_number = col("_number")
        time = col(time_column)
        start = col("_start")
        end = col("_end")
        next_start = lead("valid_from").over(
            Window.partitionBy("id", "_page").orderBy(version_number)
        )
        is_in_interval = (start <= time) & (end.isNull() | (time < end))
        joined = df.withColumn("_number", lit(0))
        for stride in self._strides:
            page = coalesce(
                version_number - version_number % (stride * self._page_size), lit(0)
            ).alias("_page")
            # Unmatched rows default to the first page, so short histories need no entries in the upper index levels.
            index_entries = (
                self._table.rows
                if stride == 1
                else self._table.rows.filter(
                    (version_number % stride == 0) & (version_number > 0)
                )
            )
            intervals = index_entries.select("*", page).select(
                "id", "_page", version_number, "valid_from", next_start, "value"
            )
            intervals = intervals.toDF(
                id_column, "_page", "_number", "_start", "_end", output_column
            )
            joined = join_on_id(
                joined.select(*df.columns, page),
                intervals,
                [id_column, "_page"],
                where=is_in_interval,
            )
        return joined.select(*df.columns, output_column)


def aggregate_as_of(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    order_column: str,
    aggregates: Mapping[str, MergeableAggregate],
    *,
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Add ``aggregates`` to each probe row, computed over events with the same keys at or before its ``order_column``.

    The two inputs are unioned into one timeline, which avoids a many-to-many join. Aggregates must only
    reference columns exclusive to ``events``. ``tie_breakers`` are columns from either input that allow many
    rows with the same ``order_column`` value to be split across tasks.
    """
    timeline = events.withColumn("_is_probe", lit(False)).unionByName(
        probes.withColumn("_is_probe", lit(True)), allowMissingColumns=True
    )
    aggregated = with_running_aggregates(
        timeline, keys, [order_column, "_is_probe", *tie_breakers], aggregates
    )
    return aggregated.filter("_is_probe").select(*probes.columns, *aggregates)

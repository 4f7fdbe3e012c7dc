"""A plain Parquet table with exactly-once streaming appends."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, bool_or, col, lit
from pyspark.sql.types import StructType

from ledgerlake.schemas import COUNT, schema
from ledgerlake.sources.batches import BATCH_COLUMN
from ledgerlake.sources.compaction import compact, finish_rewrite, rewrite_partitions
from ledgerlake.sources.folders import find
from ledgerlake.sources.tables import append_rows, empty_dataframe

BATCH_GROUP = "batch_group"


class AppendOnlyTable:
    """A table of rows with unique, non-null ``keys``. Each row stores its batch ID in ``table_batch``.

    The table is partitioned by the date or integer column ``partition_by`` if given, otherwise by groups of
    ``compact_every`` batches. Small files are compacted every ``compact_every`` batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        columns: StructType,
        keys: Sequence[str],
        *,
        partition_by: str | None = None,
        compact_every: int = 500,
    ):
        self.spark = spark
        self.root = root
        self.columns = columns
        self._keys = list(keys)
        self._folder = partition_by or BATCH_GROUP
        self._stored = schema(
            columns,
            **dict.fromkeys(
                [BATCH_COLUMN] if partition_by else [BATCH_COLUMN, BATCH_GROUP], COUNT
            ),
        )
        self._compact_every = compact_every
        self._untried_batch: int | None = None

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently. If it may be a retry, skip the rows that were already written."""
        if batch_id != self._untried_batch:
            finish_rewrite(self.spark, self.root)
            df = df.join(
                self._read().filter(col(BATCH_COLUMN) == batch_id),
                self._keys,
                "left_anti",
            )
        self._untried_batch = None
        if batch_id and batch_id % self._compact_every == 0:
            compact(self.spark, self.root)
        batch_metadata = {
            BATCH_COLUMN: batch_id,
            BATCH_GROUP: batch_id // self._compact_every,
        }
        batch_df = df.withColumns(
            {name: lit(value).cast(COUNT) for name, value in batch_metadata.items()}
        )
        append_rows(batch_df.select(*self._stored.names), self.root, self._folder)
        self._untried_batch = batch_id + 1

    def retract(self, keys_df: DataFrame, before: int) -> None:
        """Delete rows matching ``keys_df`` from batches earlier than ``before``.

        This rewrites the affected partitions, so use it sparingly.
        """
        finish_rewrite(self.spark, self.root)
        retractions = keys_df.distinct().withColumn("is_retracted", lit(True))
        is_deleted = col("is_retracted").isNotNull() & (col(BATCH_COLUMN) < before)

        def flag_retracted(df: DataFrame) -> DataFrame:
            return df.join(retractions, keys_df.columns, "left")

        partition_flags = (
            flag_retracted(self._read())
            .groupBy(self._folder)
            .agg(bool_or(is_deleted).alias("some"), bool_and(is_deleted))
        )
        affected = {
            f"{self._folder}={value}": all_deleted
            for value, _, all_deleted in partition_flags.filter("some").collect()
        }
        for partition in filter(affected.get, affected):
            empty_dataframe(self.spark, self._stored).drop(self._folder).write.parquet(
                f"{self.root}/{partition}", "overwrite"
            )
        if to_rewrite := [
            partition for partition, all_deleted in affected.items() if not all_deleted
        ]:
            rewrite_partitions(
                self.spark,
                self.root,
                to_rewrite,
                keep=lambda df: flag_retracted(df).filter(~is_deleted)[df.columns],
            )

    def read(self) -> DataFrame:
        """Read all rows, without the batch metadata columns."""
        return self._read().select(*self.columns.names)

    def _read(self) -> DataFrame:
        if not find(self.spark, self.root, f"{self._folder}=*"):
            return empty_dataframe(self.spark, self._stored)
        return self.spark.read.schema(self._stored).parquet(self.root)

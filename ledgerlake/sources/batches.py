"""Parquet tables written in numbered, atomically committed batches.

A batch is committed once Spark writes its ``_SUCCESS`` marker, so readers never see a partial batch and
retries are idempotent. A table supports only one writer at a time.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructType

from ledgerlake.schemas import schema
from ledgerlake.sources.folders import find
from ledgerlake.sources.tables import empty_dataframe

BATCH_COLUMN = "table_batch"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class BatchTable:
    """A table stored as ``root/table_batch=N/``. Read all batches together, or the latest as the current snapshot."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        columns: StructType,
        *,
        subfolders: Sequence[str] = (),
    ):
        self.spark = spark
        self.root = root
        self.columns = columns
        self._subfolders = subfolders

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = find(self.spark, self.root, f"{BATCH_COLUMN}=*/_SUCCESS")
        return sorted(
            int(marker.removeprefix(f"{BATCH_COLUMN}=").removesuffix("/_SUCCESS"))
            for marker in markers
        )

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return bool(find(self.spark, self.root, f"{BATCH_COLUMN}={batch_id}/_SUCCESS"))

    def commit(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Write ``df`` as ``batch_id`` (by default the next batch), unless that batch is already committed."""
        if batch_id is None:
            batch_id = max(self.batches(), default=-1) + 1
        elif self.has_batch(batch_id):
            return
        writer = df.select(*self.columns.names).write.options(**SUCCESS_MARKER_OPTIONS)
        writer.parquet(
            self.folder(batch_id),
            mode="overwrite",
            partitionBy=self._subfolders or None,
        )

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.read_batches(self.batches()).drop(BATCH_COLUMN)

    def read_last(self) -> DataFrame:
        """Read the latest committed batch."""
        return self.read_batches(self.batches()[-1:]).drop(BATCH_COLUMN)

    def read_batches(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given batches, with each row's batch ID in ``table_batch``."""
        read_schema = schema(self.columns, **{BATCH_COLUMN: LongType()})
        paths = [self.folder(batch_id) for batch_id in batch_ids]
        if not paths:
            return empty_dataframe(self.spark, read_schema)
        return (
            self.spark.read.schema(read_schema)
            .option("basePath", self.root)
            .parquet(*paths)
        )

    def folder(self, batch_id: int) -> str:
        """Return the path of a batch's directory."""
        return f"{self.root}/{BATCH_COLUMN}={batch_id}"

"""Invoices partitioned and sorted for point lookups by id without a full scan."""

from collections.abc import Iterable
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledgerlake.schemas import ID, INVOICE_COLUMNS, INVOICES, schema
from ledgerlake.sources.batches import BatchTable
from ledgerlake.sources.folders import find
from ledgerlake.sources.tables import empty_dataframe

MIN_BUCKETS = 16
ROWS_PER_BUCKET = 100_000_000

_PARTITION_COLUMNS = ("bucket_count", "bucket")


class InvoiceStore:
    """A versioned invoice table, with each version partitioned as ``bucket_count=N/bucket=B/``.

    An invoice's bucket is the CRC-32 of its id as a decimal string, modulo N. Any reader can compute it,
    so a lookup lists only one directory. Its files hold sorted, non-overlapping id ranges, which lets
    Parquet statistics prune all but one page.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._versions = BatchTable(
            spark,
            root,
            schema(INVOICES, bucket_count=ID, bucket=ID),
            subfolders=_PARTITION_COLUMNS,
        )

    def write(self, invoices: DataFrame, buckets: int | None = None) -> None:
        """Write a new version. Lookups use the previous version until this one is committed."""
        if buckets is None:
            buckets = max(MIN_BUCKETS, invoices.count() // ROWS_PER_BUCKET)
        if buckets < 1:
            raise ValueError(f"the number of buckets must be at least 1, got {buckets}")
        bucket = F.crc32(col("invoice_id").cast("string")) % buckets
        bucketed_df = invoices.select(
            *INVOICE_COLUMNS, lit(buckets).alias("bucket_count"), bucket.alias("bucket")
        )
        partitioned_df = bucketed_df.repartitionByRange("bucket", "invoice_id")
        self._versions.commit(
            partitioned_df.sortWithinPartitions(*_PARTITION_COLUMNS, "invoice_id")
        )

    def find(self, invoice_ids: Iterable[int]) -> DataFrame:
        """Look up invoices by id, ignoring duplicate and unknown ids."""
        unique_ids = sorted(set(map(int, invoice_ids)))
        bucket_paths = self._folders_of(unique_ids)
        if not bucket_paths:
            return empty_dataframe(self.spark, INVOICES)
        return (
            self.spark.read.schema(INVOICES)
            .parquet(*bucket_paths)
            .filter(col("invoice_id").isin(unique_ids))
        )

    def _folders_of(self, invoice_ids: list[int]) -> list[str]:
        versions = self._versions.batches()
        if not versions:
            raise FileNotFoundError(f"no invoice store under {self._versions.root}")
        root, bucket_dirs = self._versions.folder(versions[-1]), []
        for bucket_count_dir in find(self.spark, root, "bucket_count=*"):
            bucket_count = int(bucket_count_dir.removeprefix("bucket_count="))
            for bucket in {
                crc32(str(invoice_id).encode()) % bucket_count
                for invoice_id in invoice_ids
            }:
                bucket_dirs += find(
                    self.spark, root, f"{bucket_count_dir}/bucket={bucket}"
                )
        return [f"{root}/{bucket_dir}" for bucket_dir in bucket_dirs]

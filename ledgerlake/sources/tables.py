"""Read and write the platform's tables, stored as ``<data_dir>/<name>.parquet`` (a file or a directory)."""

from collections.abc import Callable, Sequence
from secrets import randbelow

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from ledgerlake.schemas import TABLES
from ledgerlake.sources.folders import escape_glob, find
from ledgerlake.workspace import ScratchTable

BATCH_BYTES_SETTING = "spark.ledgerlake.maxBytesPerBatch"
BATCH_BYTES = 32 * 1024**3

# By default Spark silently skips new files dated over a week before the latest one, which can affect restored files.
_UNLIMITED_FILE_AGE = "365000d"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, so no files are opened for schema inference."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_files(
    spark: SparkSession, path: str, columns: StructType, **options: str | int
) -> DataFrame:
    """Stream existing and newly added Parquet files, regardless of modification time.

    Micro-batch size is capped so that a job checkpoints regularly while processing a backlog.
    """
    limits = {
        "maxBytesPerTrigger": spark.conf.get(BATCH_BYTES_SETTING, str(BATCH_BYTES)),
        "maxFileAge": _UNLIMITED_FILE_AGE,
    }
    return spark.readStream.schema(columns).options(**limits, **options).parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: str | int
) -> DataFrame:
    """Read a table as a file stream, passing ``options`` to Spark's file source."""
    # The file source treats a plain path as a directory; the braces make it a glob, which can also match a file.
    return stream_files(
        spark, f"{escape_glob(data_dir)}/{{{name}.parquet}}", TABLES[name], **options
    )


def empty_dataframe(spark: SparkSession, columns: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in columns
    ]
    return spark.range(0).filter(lit(False)).select(*null_columns)


def create_table(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Write a new table and read it back. Fails if the table already exists."""
    path = f"{data_dir}/{name}.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_rows(df: DataFrame, path: str, *partition_by: str) -> None:
    """Append to a Parquet directory without committing leftover files from an interrupted write."""
    # Hadoop's committer publishes all completed task output under the attempt id, so use a random id per write.
    writer = df.write.option("mapreduce.job.application.attempt.id", randbelow(2**31))
    writer.partitionBy(*partition_by).parquet(path, mode="append")


def overwrite_directory(
    df: DataFrame,
    path: str,
    writer_factory: Callable[[DataFrame], DataFrameWriter] = lambda df: df.write,
) -> None:
    """Overwrite a Parquet directory with ``df``. Existing data is kept until ``df`` is fully materialized."""
    if find(df.sparkSession, path, "*"):
        with ScratchTable(df, "replacement") as staged:
            writer_factory(staged.rows).option(
                "partitionOverwriteMode", "static"
            ).parquet(path, mode="overwrite")
    else:
        writer_factory(df).parquet(path, mode="append")


def overwrite_date_partitions(
    df: DataFrame, root: str, date_column: str, days: Sequence[str]
) -> None:
    """Overwrite the ``date_column`` partitions for ``days``. ``df`` must contain rows for each of those days."""
    filtered_df = df.filter(
        col(date_column).isin([lit(day).cast("date") for day in days])
    ).hint("rebalance", date_column)
    if len(days) == 1:
        overwrite_directory(
            filtered_df.drop(date_column), f"{root}/{date_column}={days[0]}"
        )
    elif days:
        filtered_df.write.option("partitionOverwriteMode", "dynamic").parquet(
            root, "overwrite", date_column
        )


def publish_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Write ``df`` as a full refresh of the plain Parquet table ``root/name`` and read it back."""
    overwrite_directory(df, f"{root}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{root}/{name}")

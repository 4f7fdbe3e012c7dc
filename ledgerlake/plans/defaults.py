"""Default dates and output paths for plans."""

from pyspark.sql import SparkSession

from ledgerlake.workspace import scratch_path

# Timestamp of the source database snapshot.
SNAPSHOT_TIME = "2024-02-01 00:00:00"
# Earliest date the topic still retains messages for; streams treat earlier invoices as historical data.
STREAM_START = "2023-12-01"
# Train/test cutoff: models are trained on data known before this date and evaluated on later data.
TRAINING_END = "2023-10-01"


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a scratch directory that lasts for the lifetime of the process."""
    return output or scratch_path(spark, "output")

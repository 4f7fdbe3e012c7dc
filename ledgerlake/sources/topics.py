"""Message topics backed by Kafka or a Parquet archive. Both return rows with the ``MESSAGES`` schema."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    pmod,
)

from ledgerlake.schemas import INVOICE_TOPIC, MESSAGES
from ledgerlake.sources.folders import find
from ledgerlake.sources.tables import append_rows, empty_dataframe, stream_files

# Maps Spark's Kafka source columns to their names in MESSAGES.
KAFKA_COLUMNS = {
    "offset": "msg_offset",
    "topic": "topic",
    "partition": "msg_partition",
    "key": "msg_key",
    "value": "msg_value",
    "timestamp": "msg_timestamp",
    "timestampType": "timestamp_type",
}


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the ``MESSAGES`` schema."""
    return records.withColumnsRenamed(KAFKA_COLUMNS).select(*MESSAGES.names)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package matching the running Spark version."""

    servers: str
    name: str = INVOICE_TOPIC
    max_records_per_batch: int = 10_000_000
    max_records_per_task: int = 250_000
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def source_options(self) -> dict[str, str]:
        """Return the source options for subscribing to the topic from the earliest offset."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(self.max_records_per_batch),
            "maxRecordsPerPartition": str(self.max_records_per_task),
            **self.options,
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream."""
        return from_kafka_records(
            spark.readStream.format("kafka").options(**self.source_options()).load()
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all currently retained messages as a batch."""
        return from_kafka_records(
            spark.read.format("kafka").options(**self.source_options()).load()
        )

    def publish(self, records: DataFrame) -> None:
        """Publish records (``topic``, ``msg_key``, ``msg_value``) with at-least-once delivery."""
        kafka_records = records.select(
            "topic", col("msg_key").alias("key"), col("msg_value").alias("value")
        )
        options = {"kafka.bootstrap.servers": self.servers, **self.options}
        kafka_records.write.format("kafka").options(**options).save()


@dataclass(frozen=True)
class FolderTopic:
    """A topic archived in a Parquet directory, for replays and deployments without a broker."""

    folder: str
    partitions: int = 8

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages from existing and newly added files."""
        return stream_files(spark, self.folder, MESSAGES)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all currently archived messages as a batch."""
        if not find(spark, self.folder, "*.parquet"):
            return empty_dataframe(spark, MESSAGES)
        return spark.read.schema(MESSAGES).parquet(self.folder)

    def add(self, messages: DataFrame) -> None:
        """Archive messages that already have their partition and offset."""
        append_rows(messages.select(*MESSAGES.names), self.folder)

    def publish(self, records: DataFrame) -> None:
        """Append records (``topic``, ``msg_key``, ``msg_value``), assigning partitions by key hash.

        Offsets increase but have gaps, as in a compacted topic; contiguous offsets would require a shuffle.
        """
        max_offset = self.read(records.sparkSession).agg(F.max("msg_offset")).first()[0]
        metadata_columns = {
            "msg_partition": pmod(F.hash("msg_key"), lit(self.partitions)),
            "msg_offset": monotonically_increasing_id()
            + (0 if max_offset is None else max_offset + 1),
            "msg_timestamp": current_timestamp(),
            "timestamp_type": lit(0),
        }
        self.add(records.withColumns(metadata_columns))

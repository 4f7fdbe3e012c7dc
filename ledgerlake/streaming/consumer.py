"""Consumers that write every message to a sink, either flattened or raw."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ledgerlake.functions.dates import utc_date
from ledgerlake.operators.messages import FLAT_COLUMNS, flatten_invoices
from ledgerlake.schemas import INVOICE_TOPIC, MESSAGE_KEYS, MESSAGES
from ledgerlake.sources.appended import AppendOnlyTable
from ledgerlake.sources.compaction import UNSORTED_WRITES
from ledgerlake.sources.tables import empty_dataframe
from ledgerlake.streaming.job import StreamJob


class InvoiceConsumer(StreamJob):
    """Append one flattened invoice row per message to a ``console`` or file sink."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        sink: str = "console",
        topic: str = INVOICE_TOPIC,
    ):
        super().__init__(spark, root)
        self.sink = sink
        self.topic = topic
        self.path = f"{root}/invoices"

    def rows(self, messages: DataFrame) -> DataFrame:
        """Return the flattened invoice rows to write to the sink."""
        return flatten_invoices(messages, self.topic).select(*FLAT_COLUMNS)

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        options = (
            {"truncate": "false"} if self.sink == "console" else {"path": self.path}
        )
        return self.rows(messages).writeStream.format(self.sink).options(**options)

    def read(self) -> DataFrame:
        output_schema = self.rows(empty_dataframe(self.spark, MESSAGES)).schema
        return self.spark.read.format(self.sink).schema(output_schema).load(self.path)


class TopicArchive(StreamJob):
    """Archive raw records from all topics exactly once in a Parquet table partitioned by UTC date."""

    keys = MESSAGE_KEYS
    partition_by: str | None = "sent_on"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        output_schema = self.rows(empty_dataframe(spark, MESSAGES)).schema
        self.table = AppendOnlyTable(
            spark,
            f"{root}/messages",
            output_schema,
            self.keys,
            partition_by=self.partition_by,
        )

    def rows(self, messages: DataFrame) -> DataFrame:
        """Return the rows to append to the table."""
        return messages.select(
            *MESSAGES.names, utc_date("msg_timestamp").alias("sent_on")
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return self.rows(messages).writeStream.foreachBatch(self.table.append)

    def read(self) -> DataFrame:
        return self.table.read()

    def _settings(self) -> dict[str, str]:
        return super()._settings() | UNSORTED_WRITES


class TopicLanding(TopicArchive):
    """Write one topic's messages to a Parquet table exactly once, as flattened rows with partition and offset."""

    keys = ["msg_partition", "msg_offset"]
    partition_by = None

    def __init__(self, spark: SparkSession, root: str, topic: str = INVOICE_TOPIC):
        self.topic = topic
        super().__init__(spark, root)

    def rows(self, messages: DataFrame) -> DataFrame:
        flattened_df = flatten_invoices(super().rows(messages), self.topic)
        return flattened_df.select(*self.keys, "sent_on", *FLAT_COLUMNS).drop(
            "issue_date_converted"
        )

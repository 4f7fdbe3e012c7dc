"""Shared streaming job infrastructure: checkpointing, state store configuration and query lifecycle."""

import logging
import signal
from abc import ABC, abstractmethod
from collections.abc import Callable
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerlake.session import (
    SHUFFLE_PARTITIONS,
    default_settings,
    is_local,
    shuffle_partitions,
)
from ledgerlake.sources.folders import is_mounted
from ledgerlake.sources.keyed import KeyedTable
from ledgerlake.streaming.archive import replay_archive_in_steps
from ledgerlake.workspace import ScratchTable

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"

# No job drops late messages, so state is unbounded. RocksDB keeps it off-heap, changelog checkpointing
# uploads only each batch's changes, and join state format 3 needs one state store instead of four.
STATE_SETTINGS = {
    STATE_PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.join.stateFormatVersion": "3",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Renames are already atomic on a mounted file system. To guarantee atomicity, Spark's default checkpoint
# file manager spawns several shell commands for every checkpoint and state file.
MOUNTED_FOLDER_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

BatchHandler = Callable[[DataFrame, int], None]

_log = logging.getLogger(__name__)


class StreamJob(ABC):
    """Base class for jobs that consume messages and write their tables and checkpoint under ``root``.

    A job restarted with the same root and source resumes from its checkpoint.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @abstractmethod
    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Build the stream writer with the job's transformations and sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current output."""

    def start(self, messages: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a query that processes available data and terminates, or triggers every ``interval`` until stopped."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.writer(messages)
            .option("checkpointLocation", f"{self.root}/progress")
            .trigger(**trigger)
        )
        with default_settings(self.spark, self._settings()):
            return writer.start()

    def drain(self, messages: DataFrame) -> DataFrame:
        """Process all available messages and return the result."""
        self.start(messages).awaitTermination()
        return self.read()

    def replay(self, data_dir: str, steps: int) -> DataFrame:
        """Replay the archived messages in ``data_dir``, restarting the query for each step.

        Subsequent replays with the same root process only new messages.
        """
        for messages in replay_archive_in_steps(self.spark, data_dir, self.root, steps):
            self.start(messages).awaitTermination()
        return self.read()

    def _settings(self) -> dict[str, str]:
        """Return the query's default Spark settings. Explicit session settings take precedence."""
        # Each shuffle partition has its own state store, and the partition count is fixed on the first run.
        cores = self.spark.sparkContext.defaultParallelism
        num_partitions = (
            cores
            if is_local(self.spark)
            else max(cores, shuffle_partitions(self.spark))
        )
        state_settings = (
            {} if self.spark.conf.get(STATE_PROVIDER, None) else STATE_SETTINGS
        )
        checkpoint_settings = (
            MOUNTED_FOLDER_SETTINGS if is_mounted(self.spark, self.root) else {}
        )
        return (
            {SHUFFLE_PARTITIONS: str(num_partitions)}
            | state_settings
            | checkpoint_settings
        )

    def _staged(self, handler: BatchHandler) -> BatchHandler:
        """Wrap ``handler`` so that each micro-batch is first materialized to a scratch table.

        Spark plans a micro-batch without adaptive query execution and recomputes it on every use. The staged
        copy is computed once, and its joins benefit from runtime broadcast selection and skew handling.
        """

        def handle_staged_batch(batch_df: DataFrame, batch_id: int) -> None:
            with ScratchTable(batch_df, "micro-batch") as staged:
                handler(staged.read(self.spark), batch_id)

        return handle_staged_batch


def upsert_batch(table: KeyedTable, updates: DataFrame, batch_id: int) -> None:
    """Upsert a micro-batch of streaming aggregation updates into ``table``, evaluating it exactly once."""
    if batch_id < table.next_batch():
        # Spark retries a batch that is missing from its commit log, and the batch must run to commit its state.
        updates.write.format("noop").mode("overwrite").save()
    else:
        table.merge(updates, batch_id)


def _log_batches(query: StreamingQuery, last_logged_id: int) -> int:
    """Log completed, non-empty batches after ``last_logged_id`` and return the last batch id logged."""
    for progress in query.recentProgress:
        if progress.numInputRows and progress.batchId > last_logged_id:
            last_logged_id = progress.batchId
            _log.info(
                "batch %d: %d records in %d ms",
                last_logged_id,
                progress.numInputRows,
                progress.batchDuration,
            )
    return last_logged_id


def run_until_stopped(query: StreamingQuery) -> None:
    """Await query termination in the main thread. SIGINT or SIGTERM stops the query, leaving its checkpoint valid."""
    stop_requested = Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_requested.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    last_logged_id, has_terminated = -1, False
    try:
        while not has_terminated:
            if stop_requested.is_set():
                query.stop()
            has_terminated = query.awaitTermination(1)
            last_logged_id = _log_batches(query, last_logged_id)
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)

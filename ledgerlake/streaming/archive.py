"""Replay archived messages incrementally, so a job can be stopped before it has consumed all input."""

from collections.abc import Iterator
from itertools import pairwise
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledgerlake.schemas import INVOICE_TOPIC, MESSAGES
from ledgerlake.sources.batches import BatchTable
from ledgerlake.sources.folders import escape_glob, find
from ledgerlake.sources.tables import read_table, stream_table
from ledgerlake.sources.topics import FolderTopic
from ledgerlake.workspace import materialize


def filter_after_offsets(
    messages: DataFrame, previous_messages: DataFrame
) -> DataFrame:
    """Return the messages after the highest offset in ``previous_messages`` for each topic partition."""
    partition_keys = ["topic", "msg_partition"]
    last_offset = col("last_offset")
    max_offsets = materialize(
        previous_messages.groupBy(*partition_keys).agg(
            F.max("msg_offset").alias("last_offset")
        ),
        "offsets",
    )
    joined_df = messages.join(max_offsets, partition_keys, "left")
    return joined_df.filter(
        last_offset.isNull() | (col("msg_offset") > last_offset)
    ).select(*messages.columns)


def split_by_offset_range(
    messages: DataFrame, num_splits: int, topic: str | None = INVOICE_TOPIC
) -> list[DataFrame]:
    """Split into at most ``num_splits`` consecutive offset ranges, balanced by message count in ``topic`` or overall."""
    topic_messages = messages.filter(col("topic") == topic) if topic else messages
    probabilities = [i / num_splits for i in range(1, num_splits)]
    bounds = (
        topic_messages.approxQuantile("msg_offset", probabilities, 0.001)
        if probabilities
        else []
    )
    offset = col("msg_offset")
    upper_bound_predicates = [
        lit(False),
        *(offset <= int(bound) for bound in bounds),
        lit(True),
    ]
    return [
        messages.filter(current & ~previous)
        for previous, current in pairwise(upper_bound_predicates)
    ]


def replay_archive_in_steps(
    spark: SparkSession,
    data_dir: str,
    job_root: str,
    steps: int,
    topic: str | None = INVOICE_TOPIC,
) -> Iterator[DataFrame]:
    """Yield streams over progressively more of ``invoice_messages`` in ``data_dir``; the last covers all messages.

    An archive with enough files is read in place, with each step before the last adding one file. A stream cannot
    read part of a file, so an archive with fewer files than steps is first split and staged in ``job_root/inbox``.
    """
    if steps < 1:
        raise ValueError(f"the number of steps must be at least 1, got {steps}")
    archive = read_table(spark, data_dir, "invoice_messages")
    file_names = sorted(
        {escape_glob(unquote(path.rpartition("/")[2])) for path in archive.inputFiles()}
    )
    inbox = BatchTable(spark, f"{job_root}/inbox", MESSAGES)
    if inbox.batches() or (
        len(file_names) < steps and not find(spark, job_root, "progress")
    ):
        for split_df in split_by_offset_range(
            filter_after_offsets(archive, inbox.read()) if inbox.batches() else archive,
            steps,
            topic,
        ):
            inbox.commit(split_df)
            yield FolderTopic(f"{escape_glob(inbox.root)}/*").stream(spark)
    else:
        for step in range(1, min(steps, len(file_names))):
            yield stream_table(
                spark,
                data_dir,
                "invoice_messages",
                pathGlobFilter=f"{{{','.join(file_names[:step])}}}",
            )
        yield stream_table(spark, data_dir, "invoice_messages")

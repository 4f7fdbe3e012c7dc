"""Tests for append-only streaming tables and small-file compaction."""

from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import array, col, lit, xxhash64

from ledgerlake.plans import streams, streams_sql
from ledgerlake.schemas import ID, schema
from ledgerlake.sources import compaction
from ledgerlake.sources.appended import AppendOnlyTable
from tests.support import (
    assert_matches_sql,
    list_parquet_files,
    make_message,
    recorded_plans,
    rows,
    corrupt_files,
    write_tables,
)


def _table(spark, root: str, **options) -> AppendOnlyTable:
    return AppendOnlyTable(spark, root, schema(id=ID), ["id"], **options)


def _read_ids(spark, root: str) -> list[int]:
    """Return the sorted IDs visible to a plain Parquet reader."""
    return sorted(row.id for row in spark.read.parquet(root).collect())


def test_retry_completes_partially_written_batch(spark, root):
    _table(spark, root).append(spark.range(2), 0)
    _table(spark, root).append(spark.range(5), 0)
    assert _read_ids(spark, root) == list(range(5))


def test_retry_does_not_commit_task_output_from_killed_write(spark, root):
    spark.range(3).write.parquet(
        f"{root}/_temporary/0/task_202401010000_0001_m_000000/batch_group=0"
    )
    _table(spark, root).append(spark.range(3), 0)
    assert _read_ids(spark, root) == [0, 1, 2]


def test_append_compacts_files_periodically(spark, root):
    table = _table(spark, root, compact_every=3)
    for batch_id in range(7):
        table.append(
            spark.range(4 * batch_id, 4 * batch_id + 4, numPartitions=2), batch_id
        )
    assert _read_ids(spark, root) == list(range(28))
    assert [
        partition.files for partition in compaction.list_partitions(spark, root)
    ] == [1, 1, 2]


def test_retract_only_deletes_rows_from_earlier_batches(spark, root):
    table = _table(spark, root, compact_every=1)
    for batch_id, id_range in enumerate([(0, 2), (2, 4), (4, 5)]):
        table.append(spark.range(*id_range, numPartitions=1), batch_id)
    table.retract(spark.range(1, 5), before=2)
    assert _read_ids(spark, root) == [0, 4]


def test_compaction_only_rewrites_fragmented_partitions(spark, tmp_path):
    root = str(tmp_path / "a table")
    kinds = array(*map(lit, ["007", "a/b: c", None]))
    fragmented = spark.range(30, numPartitions=5).withColumn(
        "kind", kinds[(col("id") % 3).cast("int")]
    )
    fragmented.write.parquet(root, partitionBy="kind")
    spark.range(30, 33, numPartitions=1).withColumn("kind", lit("whole")).write.parquet(
        root, "append", "kind"
    )
    rows_before = rows(spark.read.parquet(root))
    untouched_files = list_parquet_files(Path(root, "kind=whole"))
    assert len(compaction.compact(spark, root)) == 3
    assert rows(spark.read.parquet(root)) == rows_before
    assert len(list_parquet_files(root)) == 4 and untouched_files <= list_parquet_files(
        root
    )
    assert compaction.compact(spark, root) == []


def test_compacts_large_unpartitioned_table_to_target_file_size(spark, root):
    spark.range(60_000, numPartitions=40).withColumn(
        "noise", xxhash64("id")
    ).write.parquet(root)
    compaction.compact(spark, root, target_bytes=200_000)
    assert _read_ids(spark, root) == list(range(60_000))
    assert all(
        100_000 <= path.stat().st_size <= 220_000 for path in list_parquet_files(root)
    )


def test_archive_write_and_compaction_do_not_sort_messages(spark, tmp_path):
    records = [make_message(n, b"text", sent=f"2024-01-2{n % 3}") for n in range(24)]
    data_dir = write_tables(tmp_path / "data", invoice_messages=records)
    with recorded_plans(spark, tmp_path / "events") as plans:
        result = streams.compact_stream_table(spark, data_dir)
    write_plans = [
        plan
        for plan in plans
        if "WriteFiles" in plan and "msg_value" in plan and "sent_on" in plan
    ]
    assert len(write_plans) == 8 and not any(
        "Sort" in plan.split("BroadcastExchange")[0] for plan in write_plans
    )
    assert_matches_sql(result, data_dir, streams_sql.COMPACT_STREAM_TABLE, min_rows=24)


def test_preserves_null_and_duplicate_messages_when_partitions_exceed_open_file_limit(
    spark, tmp_path, root
):
    days = [date(2024, 1, 1) + timedelta(n % 35) for n in range(140)]
    records = [make_message(n, None, sent=day) for n, day in enumerate(days)]
    undated_record = (140, None, None, None, None, None, None)
    data_dir = write_tables(
        tmp_path / "data", invoice_messages=[*records, records[0], undated_record]
    )
    result = streams.compact_stream_table(spark, data_dir, steps=2, output=root)
    offset_dates = [*enumerate(days), (0, days[0])]
    assert rows(result.select("msg_offset", "sent_on", "day_files")) == Counter(
        (n, day, 1) for n, day in offset_dates
    )
    stored = spark.read.parquet(f"{root}/messages").select("msg_offset", "sent_on")
    assert rows(stored) == Counter([*offset_dates, (140, None)])


def test_compaction_writes_one_file_per_task(spark, root):
    spark.range(48, numPartitions=2).withColumn("day", col("id") % 12).write.parquet(
        root, partitionBy="day"
    )
    compaction.compact(spark, root)
    assert sorted(
        int(path.name.split("-")[1]) for path in list_parquet_files(root)
    ) == list(range(12))
    assert _read_ids(spark, root) == list(range(48))


def test_stream_completes_interrupted_compaction(spark, root, monkeypatch):
    _table(spark, root).append(spark.range(6, numPartitions=3), 0)
    with monkeypatch.context() as patch:
        patch.setattr(compaction, "finish_rewrite", lambda *_: None)
        compaction.compact(spark, root)
    corrupt_files(list_parquet_files(root))
    _table(spark, root).append(spark.range(6, 8), 1)
    compaction.compact(spark, root)
    assert _read_ids(spark, root) == list(range(8))


@pytest.mark.parametrize(
    "stray",
    ["_spark_metadata/0", "notes.txt", "other/rows.parquet", "day=1/rows.parquet"],
)
def test_compaction_rejects_directory_with_unexpected_files(spark, root, stray):
    spark.range(6, numPartitions=3).write.parquet(root)
    Path(root, stray).parent.mkdir(exist_ok=True)
    Path(root, stray).write_text("keep")
    paths_before = set(Path(root).rglob("*"))
    with pytest.raises(ValueError):
        compaction.compact(spark, root)
    assert set(Path(root).rglob("*")) == paths_before

"""Check that streaming jobs produce the same results regardless of batching, restarts and redelivery."""

import os
import signal
import time
from collections import Counter
from decimal import Decimal
from pathlib import Path
from threading import Timer

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ledgerlake.operators.change_log import (
    apply_changes,
    extract_valid_changes,
    latest_changes,
)
from ledgerlake.operators.periods import filter_before_date
from ledgerlake.plans import streams, streams_sql
from ledgerlake.plans.defaults import STREAM_START
from ledgerlake.schemas import INVOICE_COLUMNS, SUMMARY
from ledgerlake.session import default_settings
from ledgerlake.sources.sorted import get_or_create_sorted_table
from ledgerlake.sources.tables import (
    BATCH_BYTES_SETTING,
    read_table,
    read_tables,
    stream_table,
)
from ledgerlake.sources.topics import FolderTopic
from ledgerlake.streaming import (
    alerts,
    consumer,
    feeds,
    outbox,
    published,
    replica,
    sessions,
    totals,
)
from ledgerlake.streaming.archive import split_by_offset_range
from ledgerlake.streaming.job import StreamJob, run_until_stopped
from tests.support import (
    assert_matches_sql,
    at,
    collect_by_key,
    list_parquet_files,
    envelope,
    get_executed_plan,
    create_dataframe,
    invoice,
    make_message,
    rows,
    corrupt_files,
    write_tables,
)

JOBS = {
    "consume_stream_restart": lambda spark, root, **_: consumer.TopicLanding(
        spark, root
    ),
    "replica_merge_stream": lambda root, invoices, **_: replica.ReplicaMerge(
        root, invoices
    ),
    "live_summary": lambda spark, root, **_: totals.LiveSummary(spark, root),
    "live_summary_corrected": lambda root, invoices, **_: totals.CorrectedSummary(
        root, invoices
    ),
    "live_hourly_kpis": lambda spark, root, **_: totals.HourlyMetrics(spark, root),
    "new_invoice_feed": lambda root, customers, **_: feeds.create_invoice_feed_job(
        root, customers
    ),
    "notification_outbox": lambda root, invoices, customers, **_: outbox.NotificationOutbox(
        root, invoices, customers
    ),
    "score_new_invoices": lambda root, past, **_: feeds.create_risk_scoring_job(
        root, past
    ),
    "stream_velocity_alerts": lambda spark, root, **_: alerts.VelocityAlerts(
        spark, root
    ),
    "stream_billing_sessions": lambda spark, root, **_: sessions.BillingSessions(
        spark, root
    ),
    "stream_first_trades": lambda root, past, **_: alerts.FirstTrades(root, past),
    "stream_account_change_alerts": lambda root, activity, **_: alerts.AccountChangeAlerts(
        root, activity
    ),
}

PARQUET_TABLES = {
    "live_summary": "summary",
    "live_summary_corrected": "summary",
    "live_hourly_kpis": "hours",
    "new_invoice_feed": "rows",
    "notification_outbox": "outbox",
    "score_new_invoices": "rows",
    "stream_velocity_alerts": "alerts",
    "stream_first_trades": "flags",
    "stream_account_change_alerts": "alerts",
}


class Producer:
    """Test producer that appends messages to a file-based topic, one file per call."""

    def __init__(self, spark, folder: Path):
        self._spark = spark
        self._sent = 0
        self.topic = FolderTopic(str(folder))

    def send(self, *values: bytes | None, sent: str = "2024-01-20"):
        """Append the messages and return the topic as a streaming DataFrame."""
        records = [
            make_message(offset, value, sent=sent)
            for offset, value in enumerate(values, self._sent)
        ]
        self._sent += len(records)
        self.topic.add(
            create_dataframe(self._spark, "invoice_messages", records).coalesce(1)
        )
        return self.topic.stream(self._spark)


@pytest.fixture
def producer(spark, tmp_path):
    return Producer(spark, tmp_path / "topic")


def _simulate_crash_before_commit(job: StreamJob) -> None:
    """Delete the last checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(job.root, "progress", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def make_job(spark, odd_dir, root):
    invoices, customers = read_tables(spark, odd_dir, "invoices", "customers")
    inputs = {
        "invoices": invoices,
        "customers": customers,
        "past": filter_before_date(invoices, STREAM_START),
        "activity": stream_table(spark, odd_dir, "portal_activity"),
    }
    return lambda name: JOBS[name](spark=spark, root=root, **inputs)


@pytest.fixture
def archive(spark, odd_dir):
    return read_table(spark, odd_dir, "invoice_messages")


def _add_backdated_file(topic: FolderTopic, messages, days: int) -> None:
    """Append the messages as one file and backdate its modification time by `days` days."""
    existing_files = list_parquet_files(topic.folder)
    topic.add(messages.coalesce(1))
    (new_file,) = list_parquet_files(topic.folder) - existing_files
    os.utime(new_file, (time.time() - days * 86_400,) * 2)


def _assert_output_for_all_readers(job: StreamJob, name: str, data_dir: str) -> None:
    result = job.read()
    assert_matches_sql(result, data_dir, getattr(streams_sql, name.upper()), min_rows=1)
    if name in PARQUET_TABLES:
        assert rows(
            job.spark.read.parquet(f"{job.root}/{PARQUET_TABLES[name]}").select(
                result.columns
            )
        ) == rows(result)


@pytest.mark.parametrize("name", JOBS)
def test_output_is_unaffected_by_restarts_batch_replay_and_backdated_files(
    odd_dir, archive, producer, make_job, name
):
    for step, chunk in enumerate(split_by_offset_range(archive, 3)):
        _add_backdated_file(producer.topic, chunk, days=30 * step)
        job = make_job(name)
        job.drain(producer.topic.stream(job.spark))
        if step == 1:
            _simulate_crash_before_commit(job)
    _assert_output_for_all_readers(job, name, odd_dir)


@pytest.mark.parametrize("name", JOBS)
def test_output_is_unaffected_by_single_file_batches_in_reverse_order(
    spark, odd_dir, archive, producer, make_job, name
):
    for step, chunk in enumerate(split_by_offset_range(archive, 3)):
        _add_backdated_file(producer.topic, chunk, days=30 * step)
    job = make_job(name)
    with default_settings(spark, {BATCH_BYTES_SETTING: "1"}):
        query = job.start(producer.topic.stream(spark))
    query.awaitTermination()
    assert query.lastProgress.batchId == 2
    _assert_output_for_all_readers(job, name, odd_dir)


@pytest.mark.parametrize("files", [1, 3])
def test_replay_is_incremental_and_reads_in_place_given_enough_files(
    odd_dir, archive, tmp_path, root, files
):
    job = consumer.TopicLanding(archive.sparkSession, root)
    archive_dir = f"{tmp_path}/invoice_messages.parquet"
    archive.where("msg_offset < 100").repartition(files).write.parquet(archive_dir)
    assert job.replay(str(tmp_path), 2).count() == 50
    assert Path(root, "progress", "commits", "1").exists() and Path(
        root, "inbox"
    ).exists() == (files == 1)
    archive.where("msg_offset >= 100").write.parquet(archive_dir, "append")
    for _ in range(2):
        assert_matches_sql(
            job.replay(str(tmp_path), 2), odd_dir, streams_sql.CONSUME_STREAM_RESTART
        )


def test_live_summary_counts_late_messages_and_deduplicates_redeliveries(
    spark, root, producer
):
    redelivered, on_time, late = (
        envelope("c", n, invoice(n, 1, 1, issued="2020-05-05")) for n in (1, 2, 3)
    )
    job = totals.LiveSummary(spark, root)
    job.drain(producer.send(redelivered, on_time, sent="2024-06-01"))
    summary = job.drain(producer.send(redelivered, late, sent="2024-01-01"))
    assert collect_by_key(summary.drop("issue_date_yearmonth")) == {1: (30, 30)}
    assert rows(spark.read.parquet(f"{root}/summary").select(*SUMMARY.names)) == rows(
        summary
    )


def test_delete_notifications_are_recomputed_when_newer_preceding_version_arrives(
    spark, root, producer
):
    job = outbox.NotificationOutbox(
        root,
        create_dataframe(spark, "invoices", [invoice(1, 7, 8)]),
        create_dataframe(spark, "customers", []),
    )

    def send_and_collect_deletions(*values: bytes) -> dict:
        return collect_by_key(
            job.drain(producer.send(*values))
            .where("status = 'deleted'")
            .select("customer_id", "invoice_id")
        )

    assert send_and_collect_deletions(
        envelope("d", 9, invoice(1)), envelope("d", 9, invoice(2))
    ) == {7: 1, 8: 1}
    late_versions = envelope("u", 5, invoice(1, 3, None)), envelope(
        "r", 0, invoice(2, None, 4)
    )
    assert send_and_collect_deletions(*late_versions) == {3: 1, 4: 2}
    _simulate_crash_before_commit(job)
    assert send_and_collect_deletions(envelope("c", 1, invoice(1, 5, 6))) == {
        3: 1,
        4: 2,
    }


@pytest.mark.parametrize(
    "name", ["live_summary_corrected", "notification_outbox", "replica_merge_stream"]
)
def test_batch_prunes_stored_invoice_files_by_key(
    spark, root, producer, many_files, name
):
    invoices = create_dataframe(
        spark, "invoices", [invoice(n, n, None) for n in range(400)]
    )
    job = JOBS[name](
        root=root, invoices=invoices, customers=create_dataframe(spark, "customers", [])
    )
    state_files = list_parquet_files(f"{root}/state/invoices")
    unrelated_files = [
        path
        for path in state_files
        if path.parent.name == "rows" and "part-00000" not in path.name
    ]
    assert len(unrelated_files) > 3
    corrupt_files(unrelated_files)
    result = job.drain(producer.send(envelope("d", 5, invoice(2))))
    if name == "replica_merge_stream":
        lookup_result = replica.lookup_in_replica(spark, root, [1, 2, 2, -1]).select(
            "invoice_id", "is_found", "lsn"
        )
        assert collect_by_key(lookup_result) == {
            1: (True, None),
            2: (False, 5),
            -1: (False, None),
        }
    else:
        assert result.dropna(subset=result.columns[0]).count() == (
            1 if name == "notification_outbox" else 399
        )


def test_interrupted_publish_recovers_without_rewriting_other_months(
    spark, root, producer
):
    invoices = create_dataframe(
        spark, "invoices", [invoice(n, issued=f"2023-0{n}-15") for n in (1, 2, 3)]
    )
    job = published.LiveTables(root, invoices)
    unaffected_files = list_parquet_files(
        f"{root}/invoices/issue_date_yearmonth=2023-03-01"
    )
    stream = producer.send(envelope("u", 5, invoice(1, 3, issued="2023-02-01")))
    job.drain(stream)
    _simulate_crash_before_commit(job)
    corrupt_files(
        path
        for table in ("invoices", "summary")
        for path in list_parquet_files(f"{root}/{table}")
        if "2023-02" in str(path)
    )
    summary = published.LiveTables(root, invoices).drain(stream)

    expected = apply_changes(
        invoices, latest_changes(extract_valid_changes(producer.topic.read(spark)))
    )
    assert rows(
        spark.read.parquet(f"{root}/invoices").select(*INVOICE_COLUMNS)
    ) == rows(expected)
    assert rows(spark.read.parquet(f"{root}/summary").select(*SUMMARY.names)) == rows(
        summary
    )
    assert summary.count() == 5 and unaffected_files <= list_parquet_files(root)


def test_batch_pushes_down_month_filter_and_does_not_reread_source(
    spark, tmp_path, root, producer, monkeypatch
):
    source_dir = write_tables(
        tmp_path / "data",
        invoices=[invoice(n, issued=f"2023-0{n}-15") for n in (1, 2, 3)],
    )
    job = published.LiveTables(root, read_table(spark, source_dir, "invoices"))
    plans = []
    corrupt_files(list_parquet_files(source_dir))
    monkeypatch.setattr(
        job.published_invoices,
        "replace",
        lambda df, _: plans.append(get_executed_plan(df)),
    )
    with default_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        job.drain(producer.send(envelope("c", 5, invoice(4, issued="2023-02-01"))))
    job.drain(producer.send(None))
    (plan,) = plans
    assert "EqualTo(issue_date_yearmonth,2023-02-01)" in plan


def test_large_batches_publish_null_and_duplicate_ids_without_counting_invoices(
    spark, root, producer, monkeypatch
):
    unchanged = [invoice(None), invoice(None), invoice(1, None), invoice(1, None)]
    invoices = create_dataframe(
        spark, "invoices", [*unchanged, invoice(2), invoice(2), invoice(3)]
    )
    job = published.LiveTables(root, invoices)
    count_calls = []
    original_count = type(invoices).count
    monkeypatch.setattr("ledgerlake.operators.change_log.ROWS_PER_TASK", 1)
    monkeypatch.setattr(
        type(invoices),
        "count",
        lambda df: count_calls.append(df.columns) or original_count(df),
    )
    updated = invoice(2, 5, 5, issued="2024-02-01")
    job.drain(producer.send(envelope("u", 5, updated), envelope("u", 6, invoice(3, 7))))
    job.drain(
        producer.send(envelope("u", 4, invoice(2, 9)), envelope("d", 7, invoice(3)))
    )
    assert count_calls == [["invoice_id"]] * 2
    assert rows(job.published_invoices.read().select(*INVOICE_COLUMNS)) == Counter(
        [*unchanged, updated]
    )
    summary = job.published.read().drop("issue_date_yearmonth")
    assert collect_by_key(summary) == {
        None: (20, 0),
        1: (20, 0),
        2: (0, 40),
        5: (10, 10),
    }


def test_publishing_resumes_from_snapshot_without_month_column(spark, root, producer):
    invoices = create_dataframe(spark, "invoices", [invoice(1), invoice(2)])
    get_or_create_sorted_table(invoices, "invoice_id", root=f"{root}/state/invoices")
    job = published.LiveTables(root, invoices)
    job.drain(producer.send(envelope("d", 5, invoice(1))))
    assert rows(job.published_invoices.read().select(*INVOICE_COLUMNS)) == {
        invoice(2): 1
    }


def test_default_session_gets_one_state_store_per_core_and_conf_is_unchanged(
    spark, tmp_path, root
):
    default_session = spark.newSession()
    default_session.conf.unset("spark.sql.shuffle.partitions")
    original_conf = default_session.conf.getAll
    stream = Producer(default_session, tmp_path / "topic").send(
        envelope("c", 1, invoice(1))
    )
    query = totals.LiveSummary(default_session, root).start(stream)
    query.awaitTermination()
    assert (
        query.lastProgress.stateOperators[0].numShufflePartitions
        == spark.sparkContext.defaultParallelism
    )
    assert default_session.conf.getAll == original_conf


def test_consumer_prints_until_sigterm(spark, root, producer):
    query = consumer.InvoiceConsumer(spark, root).start(
        producer.send(envelope("c", 1, invoice(1))), "1 second"
    )
    query.processAllAvailable()
    assert query.isActive
    assert query.recentProgress[0].sink.numOutputRows == 1
    Timer(0.2, os.kill, (os.getpid(), signal.SIGTERM)).start()
    run_until_stopped(query)
    assert not query.isActive and query.exception() is None


def test_merge_quarantines_corrupt_messages_without_rewriting_existing_files(
    spark, root, producer
):
    job = replica.ReplicaMerge(
        root, create_dataframe(spark, "invoices", [invoice(1), invoice(2)])
    )
    existing_files = list_parquet_files(root)
    # The truncated message is synthetic.
    assert rows(
        job.drain(producer.send(envelope("d", 5, invoice(1)), None, b'{"pay'))
    ) == {(*invoice(2), None): 1}
    assert rows(job.drain(producer.send(envelope("u", 4, invoice(1))))) == {
        (*invoice(2), None): 1
    }
    assert collect_by_key(job.quarantine.read().select("msg_value", "fault")) == {
        b'{"pay': "unreadable"
    }
    assert existing_files <= list_parquet_files(root)


def test_summary_drops_rows_without_invoices_and_keeps_rows_that_sum_to_zero(
    spark, root, producer
):
    job = totals.CorrectedSummary(
        root,
        create_dataframe(
            spark, "invoices", [invoice(1, 1, 1, "5.00"), invoice(2, 2, 2)]
        ),
    )
    summary = job.drain(
        producer.send(
            envelope("c", 1, invoice(3, 1, 1, "-5.00")), envelope("d", 2, invoice(2))
        )
    )
    assert collect_by_key(summary.drop("issue_date_yearmonth")) == {1: (0, 0)}


def test_late_invoice_merges_two_sessions(spark, root, producer):
    def make_create_event(n: int, time_of_day: str) -> bytes:
        return envelope("c", n, invoice(n), f"2024-01-20 {time_of_day}")

    job = sessions.BillingSessions(spark, root)
    assert (
        job.drain(
            producer.send(
                make_create_event(1, "10:00:00"), make_create_event(2, "11:00:00")
            )
        ).count()
        == 2
    )
    merged = job.drain(
        producer.send(
            make_create_event(3, "10:30:00"),
            make_create_event(4, "09:30:00"),
            make_create_event(5, "11:30:00.001"),
        )
    )
    assert collect_by_key(
        merged.select("invoice_count", "session_start", "session_end")
    ) == {
        4: (at("2024-01-20 09:30:00"), at("2024-01-20 11:00:00")),
        1: (at("2024-01-20 11:30:00.001"),) * 2,
    }


def test_late_arriving_earlier_trade_replaces_first_trade_flag(spark, root, producer):
    job = alerts.FirstTrades(
        root, create_dataframe(spark, "invoices", [invoice(1, 2, 1)])
    )
    job.drain(
        producer.send(
            envelope("c", 9, invoice(9, 1, 2)), envelope("c", 8, invoice(8, 2, 1))
        )
    )
    assert rows(
        job.drain(producer.send(envelope("c", 5, invoice(5, 1, 2)))).select(
            "invoice_id"
        )
    ) == {(5,): 1}
    _simulate_crash_before_commit(job)
    job.drain(producer.send(envelope("c", 7, invoice(7, 1, 2))))
    assert rows(spark.read.parquet(f"{root}/flags").select("invoice_id")) == {(5,): 1}


def test_growing_burst_updates_velocity_alert_without_rewriting_other_days(
    spark, root, producer
):
    def make_create_event(n: int, day: int) -> bytes:
        return envelope("c", n, invoice(n), f"2024-01-{day} 10:00:00")

    job = alerts.VelocityAlerts(spark, root, threshold=2, slide="10 minutes")
    job.drain(
        producer.send(
            make_create_event(1, 20),
            make_create_event(2, 20),
            make_create_event(3, 21),
            make_create_event(4, 21),
        )
    )
    unaffected_files = list_parquet_files(f"{root}/alerts/day=2024-01-20")
    job.drain(producer.send(make_create_event(5, 22)))
    job.drain(producer.send(make_create_event(6, 21)))
    published_counts = spark.read.parquet(f"{root}/alerts").select(
        F.day("day"), "invoice_count"
    )
    assert rows(published_counts) == {(20, 2): 1, (21, 3): 1}
    assert unaffected_files and unaffected_files <= list_parquet_files(root)


def test_late_arriving_account_change_triggers_alert(spark, tmp_path, root, producer):
    def append_activity(*entries: tuple) -> None:
        create_dataframe(spark, "portal_activity", list(entries)).write.parquet(
            f"{tmp_path}/portal_activity.parquet", "append"
        )

    append_activity()
    job = alerts.AccountChangeAlerts(
        root, stream_table(spark, str(tmp_path), "portal_activity")
    )
    commit_times = [
        "2024-01-17 22:59:59.999",
        "2024-01-17 23:00:00",
        "2024-01-20 23:00:00",
        "2024-01-20 23:00:00.001",
    ]
    invoices = producer.send(
        *(
            envelope("c", n, invoice(n), commit_time)
            for n, commit_time in enumerate(commit_times)
        )
    )
    assert job.drain(invoices).isEmpty()
    append_activity(
        (
            7,
            at("2024-01-17 23:00:00"),
            '{"type": "bank_account_changed", "actor": {"customer_id": 1}}',
        )
    )
    assert collect_by_key(job.drain(invoices).select("invoice_id", "activity_id")) == {
        1: 7,
        2: 7,
    }


def test_feed_deduplicates_invoices_when_snapshot_rows_are_included(
    spark, root, producer
):
    job = feeds.create_invoice_feed_job(
        root, create_dataframe(spark, "customers", [(1, "A")]), include_snapshot=True
    )
    feed = job.drain(
        producer.send(*(envelope(op, n, invoice(n)) for n, op in enumerate("rcu")))
    )
    assert collect_by_key(
        feed.select("invoice_id", "issuer_name", "receiver_name")
    ) == {0: ("A", None), 1: ("A", None)}
    next_batch = [
        ("c", 7, 0, "1.00"),
        ("r", 0, 1, "2.00"),
        ("r", 0, 3, "3.00"),
        ("c", 8, 3, "4.00"),
    ]
    feed = job.drain(
        producer.send(
            *(
                envelope(op, lsn, invoice(n, amount=amount))
                for op, lsn, n, amount in next_batch
            )
        )
    )
    assert collect_by_key(feed.select("invoice_id", "amount_usd")) == {
        0: 1,
        1: 10,
        3: 4,
    }


def test_scoring_accepts_custom_risk_model(spark, odd_dir):
    @pandas_udf("double")
    def is_large(amounts: pd.Series) -> pd.Series:
        return (amounts > 100).astype(float)

    scored = streams.score_new_invoices(
        spark, odd_dir, model=lambda df: is_large(df.amount_usd.cast("double"))
    )
    scores = collect_by_key(scored.select("amount_usd", "risk_score").distinct())
    assert (
        scores == {amount: float(amount > 100) for amount in scores}
        and scores[Decimal(300)] == 1
    )

"""Tests for CDC message encoding, decoding and transport. The corrupt messages are synthetic."""

import json
from collections import Counter
from decimal import Decimal

import pytest

from ledgerlake.operators.change_log import extract_valid_changes, build_invoice_replica
from ledgerlake.operators.messages import FLAT_COLUMNS, encode_changes, flatten_invoices
from ledgerlake.plans import changes
from ledgerlake.schemas import INVOICE_COLUMNS, INVOICE_TOPIC
from ledgerlake.sources.tables import read_table
from ledgerlake.sources.topics import FolderTopic, KafkaTopic, from_kafka_records
from tests.support import (
    collect_by_key,
    envelope,
    create_dataframe,
    invoice,
    messages,
    rows,
    fetch_sql_rows,
    write_tables,
)

INVOICE_ROW = invoice(3_000_000_000, 1, None, "999.90", "2024-01-15 10:30:45.999999")
CREATE_EVENT = envelope("c", 1, INVOICE_ROW, "2024-01-20")
UPDATE_EVENT = envelope("u", 2, INVOICE_ROW, "2024-01-21", amount_usd="10.00")
DELETE_EVENT = envelope("d", 3, INVOICE_ROW, "2024-01-22")


def _log(spark, *values):
    return create_dataframe(spark, "invoice_messages", messages(*values))


def test_flatten_returns_one_row_per_message(spark):
    log = _log(
        spark,
        CREATE_EVENT,
        CREATE_EVENT,
        envelope("c", 1, INVOICE_ROW, amount_usd="NaN"),
        DELETE_EVENT,
        None,
        b"{bad",
    )
    common_fields = (3_000_000_000, 1705314645999999, "2024-01-15 10:30:45", 1, None)
    expected = {
        (*common_fields, "999.90"): 2,
        (*common_fields, "NaN"): 1,
        (None,) * 6: 3,
    }
    assert rows(flatten_invoices(log).select(*FLAT_COLUMNS)) == expected


def test_redelivery_does_not_restore_stale_value_or_deleted_invoice(spark):
    assert rows(
        build_invoice_replica(_log(spark, CREATE_EVENT, UPDATE_EVENT, CREATE_EVENT))
    ) == {(*INVOICE_ROW[:4], Decimal(10), 2): 1}
    assert build_invoice_replica(
        _log(spark, CREATE_EVENT, UPDATE_EVENT, DELETE_EVENT, None, CREATE_EVENT)
    ).isEmpty()


@pytest.mark.parametrize(
    ("moment", "positions"),
    [
        ("2024-01-19", []),
        ("2024-01-20 23:59:59.999999", [1]),
        ("2024-01-21", [2]),
        ("2024-01-22", []),
    ],
)
def test_replica_supports_point_in_time_snapshots(spark, moment, positions):
    assert [
        row.lsn
        for row in build_invoice_replica(
            _log(spark, CREATE_EVENT, UPDATE_EVENT, DELETE_EVENT), moment
        ).collect()
    ] == positions


def test_quarantines_corrupt_messages_with_raw_bytes_and_error_code(
    spark, tmp_path, root
):
    expected_errors = {
        b"\xff\xfe": "unreadable",
        CREATE_EVENT[:-1]: "unreadable",
        envelope("x", 1, INVOICE_ROW): "unknown_op",
        envelope("c", None, INVOICE_ROW): "no_log_position",
        envelope("c", 1, INVOICE_ROW, invoice_id="7"): "no_invoice_id",
        envelope("c", 1, INVOICE_ROW, issue_date=10**18): "bad_issue_date",
        envelope("c", 1, INVOICE_ROW, amount_usd="1e3"): "bad_amount",
    }
    data_dir = write_tables(
        tmp_path / "data",
        invoice_messages=messages(CREATE_EVENT, None, *expected_errors),
    )
    assert (
        changes.decode_changes(spark, data_dir, root).count()
        == len(expected_errors) + 1
    )
    quarantine = spark.read.parquet(f"{root}/quarantine")
    assert collect_by_key(quarantine.select("msg_value", "fault")) == expected_errors


def test_encodes_invoice_with_explicit_nulls_and_string_amount(spark):
    record = encode_changes(
        create_dataframe(spark, "invoices", [(*INVOICE_ROW[:4], Decimal("-0.10"))])
    ).first()
    after = dict(
        zip(INVOICE_COLUMNS, (INVOICE_ROW[0], 1705314645999999, 1, None, "-0.10"))
    )
    assert json.loads(record.msg_key) == {"invoice_id": INVOICE_ROW[0]}
    assert json.loads(record.msg_value)["payload"] == {
        "before": None,
        "after": after,
        "source": {"lsn": 0},
        "op": "r",
    }


def test_published_invoices_round_trip_exactly(spark, odd_dir, root):
    published = changes.publish_invoice_changes(spark, odd_dir, output=root)
    expected_sql = "SELECT invoice_id, 'r', epoch_us(issue_date), issuer_id, receiver_id, amount_usd::VARCHAR FROM invoices"
    assert rows(published.drop("topic", "msg_key", "msg_value")) == Counter(
        fetch_sql_rows(odd_dir, expected_sql)
    )
    decoded = extract_valid_changes(FolderTopic(root).read(spark)).select(
        *INVOICE_COLUMNS
    )
    assert rows(decoded) == rows(read_table(spark, odd_dir, "invoices"))


def test_messages_with_same_key_are_ordered_within_one_partition(spark, root):
    topic = FolderTopic(root)
    invoices = create_dataframe(spark, "invoices", [invoice(n) for n in range(20)])
    topic.publish(encode_changes(invoices, op="c", lsn=1))
    topic.publish(encode_changes(invoices, op="d", lsn=2))
    offsets = extract_valid_changes(topic.read(spark)).select(
        "invoice_id", "msg_partition", "msg_offset", "op"
    )
    created, deleted = (collect_by_key(offsets.filter(offsets.op == op)) for op in "cd")
    assert all(
        created[n][0] == deleted[n][0] and created[n][1] < deleted[n][1]
        for n in range(20)
    )


def test_encoder_rejects_unknown_op(spark):
    with pytest.raises(ValueError, match="op must be"):
        encode_changes(create_dataframe(spark, "invoices", []), op="x")


def test_kafka_source_starts_at_earliest_offset_and_maps_to_message_schema(spark):
    options = KafkaTopic(
        "broker:9092", options={"kafka.security.protocol": "SSL"}
    ).source_options()
    expected = {
        "subscribe": INVOICE_TOPIC,
        "startingOffsets": "earliest",
        "kafka.security.protocol": "SSL",
    }
    assert expected.items() <= options.items()
    log = _log(spark, CREATE_EVENT)
    records = log.toDF(
        "offset", "topic", "partition", "key", "value", "timestamp", "timestampType"
    )
    assert rows(from_kafka_records(records.select(*sorted(records.columns)))) == rows(
        log
    )

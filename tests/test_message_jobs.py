"""Tests for publishing, recovering and scoring messages. The corrupt messages are synthetic."""

import json
from base64 import b64encode
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from ledgerlake.jobs import messages as jobs
from ledgerlake.operators.change_log import CHANGE_COLUMNS
from ledgerlake.operators.messages import CORRUPT_MESSAGES, decode_changes
from ledgerlake.operators.recovery import decode_binary_amount
from ledgerlake.plans import changes
from ledgerlake.sources.batches import BatchTable
from ledgerlake.sources.topics import FolderTopic
from ledgerlake.streaming.outbox import NotificationOutbox
from tests.support import (
    at,
    collect_by_key,
    envelope,
    create_dataframe,
    invoice,
    messages,
    rows,
    write_tables,
)


def _unwrap_payload(value: bytes, **overrides) -> bytes:
    return json.dumps(json.loads(value)["payload"] | overrides).encode()


def test_sequentially_published_changes_each_produce_a_notification(spark, root):
    topic = FolderTopic(f"{root}/topic")
    invoices = create_dataframe(spark, "invoices", [invoice(1, 1, None)])
    for op in "crud":
        jobs.publish_invoices(invoices, topic, op=op)
    job = NotificationOutbox(
        root,
        create_dataframe(spark, "invoices", []),
        create_dataframe(spark, "customers", []),
    )
    assert collect_by_key(job.drain(topic.stream(spark)).select("lsn", "status")) == {
        1: "created",
        2: "updated",
        3: "deleted",
    }


def test_decoder_rejects_trailing_content_and_accepts_numeric_amount(spark):
    valid = envelope("c", 1, invoice(1), amount_usd=12.5)
    suffixes = [b"", b',"x":1', b',"ended":true} junk', b",{}", b"]}", b'],"x":[1']
    decoded = decode_changes(
        create_dataframe(
            spark,
            "invoice_messages",
            messages(*(valid + suffix for suffix in suffixes)),
        )
    )
    assert collect_by_key(decoded.select("msg_offset", "amount_usd")) == {
        0: Decimal("12.50")
    } | dict.fromkeys(range(1, 6))


def test_decodes_signed_variable_length_binary_amounts(spark):
    def encode_cents(cents: int, num_bytes: int) -> str:
        return b64encode(cents.to_bytes(num_bytes, signed=True)).decode()

    max_cents = 10**12 - 1
    valid_cases = [
        (0, 1),
        (-1, 1),
        (127, 1),
        (-128, 1),
        (128, 2),
        (99990, 3),
        (-256, 20),
        (max_cents, 6),
        (-max_cents, 11),
    ]
    expected = {
        encode_cents(cents, num_bytes): Decimal(cents) / 100
        for cents, num_bytes in valid_cases
    }
    expected |= dict.fromkeys(
        [
            encode_cents(max_cents + 1, 6),
            encode_cents(2**56, 8),
            encode_cents(-(2**70), 10),
        ]
    )
    expected |= dict.fromkeys(["", "AYa", "A===", " AYaW", "AY-W"])
    encoded = spark.createDataFrame([(value,) for value in expected], "text string")
    assert (
        collect_by_key(encoded.select("text", decode_binary_amount(col("text"))))
        == expected
    )


def test_recovery_publishes_once_and_keeps_unrecoverable_messages_quarantined(
    spark, tmp_path, root
):
    unrecoverable = [
        envelope("c", 5, invoice(5), amount_usd="NaN"),
        envelope("c", 6, invoice(6), amount_usd=True),
        _unwrap_payload(envelope("c", 7, invoice(7)), payload=None),
        _unwrap_payload(envelope("c", 8, invoice(8))) + b" x",
        b"\xff",
    ]
    recoverable = [
        envelope("c", 1, invoice(1), amount_usd="AYaW"),
        _unwrap_payload(envelope("u", 2, invoice(2), None, amount_usd="1234")),
        _unwrap_payload(envelope("r", 3, invoice(3), amount_usd="/w==")),
        _unwrap_payload(envelope("d", 4, invoice(4)), after={"amount_usd": "AYaW"}),
    ]
    valid = [envelope("c", 9, invoice(9)), None]
    data_dir = write_tables(
        tmp_path / "data",
        invoice_messages=messages(*recoverable, *unrecoverable, *valid),
    )
    for _ in range(2):
        report = changes.recover_corrupt_messages(spark, data_dir, root).select(
            "msg_offset", "is_recovered", "repair"
        )
        repairs = [
            "amount",
            "envelope",
            "both",
            "envelope",
            *[None] * len(unrecoverable),
        ]
        assert collect_by_key(report) == {
            offset: (bool(repair), repair) for offset, repair in enumerate(repairs)
        }
    committed_at = at("2024-01-20")
    assert collect_by_key(
        decode_changes(FolderTopic(f"{root}/topic").read(spark)).select(*CHANGE_COLUMNS)
    ) == {
        "c": (1, committed_at, *invoice(1, amount="999.90")),
        "u": (2, None, *invoice(2, amount="1234")),
        "r": (3, committed_at, *invoice(3, amount="-0.01")),
        "d": (4, committed_at, 4, None, None, None, None),
    }
    quarantined = BatchTable(spark, f"{root}/quarantine", CORRUPT_MESSAGES).read()
    assert rows(quarantined.select("msg_value")) == {
        (value,): 1 for value in unrecoverable
    }

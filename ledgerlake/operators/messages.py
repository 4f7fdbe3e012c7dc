"""Encode and decode invoice CDC messages: JSON envelopes with epoch-microsecond times and string amounts.

``payload.op`` is c (insert), u (update), d (delete) or r (snapshot row), and ``payload.source.lsn``
is the database log sequence number. The decoders are stateless and support batch and streaming.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    lit,
    struct,
    to_json,
    try_validate_utf8,
    when,
)

from ledgerlake.functions.dates import (
    format_seconds,
    from_epoch_micros,
    from_epoch_millis,
    to_epoch_micros,
    utc_date,
)
from ledgerlake.functions.documents import with_parsed_json
from ledgerlake.functions.rows import explode_variants, build_struct
from ledgerlake.functions.text_forms import parse_amount
from ledgerlake.schemas import INVOICE_TOPIC, MESSAGES, TEXT, schema

INSERT, UPDATE, DELETE, SNAPSHOT = OPS = ("c", "u", "d", "r")

_AFTER_FIELD_DDL = "after struct<invoice_id long, issue_date long, issuer_id long, receiver_id long, amount_usd string>"
PAYLOAD_DDL = f"op string, source struct<lsn long, ts_ms long>, before struct<invoice_id long>, {_AFTER_FIELD_DDL}"

FLAT_COLUMNS = (
    "invoice_id",
    "issue_date_unixts",
    "issue_date_converted",
    "issuer_id",
    "receiver_id",
    "amount_usd",
)
CORRUPT_MESSAGES = schema(MESSAGES, fault=TEXT)


def message_text() -> Column:
    """Return the message value as a string, or null if it is not valid UTF-8."""
    return try_validate_utf8(col("msg_value").cast("string"))


def _parse_payload(messages: DataFrame, topic: str) -> DataFrame:
    topic_messages = messages.filter(col("topic") == topic)
    parsed = with_parsed_json(
        topic_messages, "envelope", message_text(), f"payload struct<{PAYLOAD_DDL}>"
    )
    return parsed.select(*messages.columns, "envelope.payload")


def flatten_invoices(messages: DataFrame, topic: str = INVOICE_TOPIC) -> DataFrame:
    """Add ``op`` and the after image as ``FLAT_COLUMNS`` to each message in the topic, without validation.

    Missing or unparseable fields are null, so deletes, tombstones and malformed messages yield rows of nulls.
    """
    after = col("payload.after")
    return _parse_payload(messages, topic).select(
        *messages.columns,
        "payload.op",
        after.invoice_id.alias("invoice_id"),
        after.issue_date.alias("issue_date_unixts"),
        format_seconds(from_epoch_micros(after.issue_date)).alias(
            "issue_date_converted"
        ),
        after.issuer_id.alias("issuer_id"),
        after.receiver_id.alias("receiver_id"),
        after.amount_usd.alias("amount_usd"),
    )


def decode_changes(messages: DataFrame, topic: str = INVOICE_TOPIC) -> DataFrame:
    """Decode the topic's messages into typed change columns, skipping tombstones.

    An invalid or incomplete message has ``is_corrupt`` set, its first validation error in
    ``fault``, and nulls in the change columns. A delete carries only the invoice id.
    """
    parsed = _parse_payload(messages.filter(col("msg_value").isNotNull()), topic)
    return extract_change_columns(parsed, parse_amount(col("payload.after.amount_usd")))


def extract_change_columns(parsed: DataFrame, amount: Column) -> DataFrame:
    """Replace ``payload`` with the columns that ``decode_changes`` adds, using ``amount`` as the parsed amount."""
    op = col("payload.op")
    after = col("payload.after")
    has_after_image = op != DELETE
    change_columns = {
        "op": op,
        "lsn": col("payload.source.lsn"),
        "committed_at": from_epoch_millis(col("payload.source.ts_ms")),
        "invoice_id": when(has_after_image, after.invoice_id).otherwise(
            col("payload.before.invoice_id")
        ),
        "issue_date": when(has_after_image, from_epoch_micros(after.issue_date)),
        "issuer_id": when(has_after_image, after.issuer_id),
        "receiver_id": when(has_after_image, after.receiver_id),
        "amount_usd": when(has_after_image, amount),
    }
    passthrough_columns = parsed.drop("payload").columns
    payload_flag = {"has_payload": col("payload").isNotNull()}
    # The generator prevents downstream filters from re-evaluating the conversions.
    typed = parsed.select(
        *passthrough_columns, explode_variants([payload_flag | change_columns])
    )

    requires_after_image = col("op") != DELETE
    fault = (
        when(~col("has_payload"), "unreadable")
        .when(col("op").isNull() | ~col("op").isin(*OPS), "unknown_op")
        .when(col("lsn").isNull(), "no_log_position")
        .when(col("invoice_id").isNull(), "no_invoice_id")
        .when(requires_after_image & col("issue_date").isNull(), "bad_issue_date")
        .when(requires_after_image & col("amount_usd").isNull(), "bad_amount")
    )
    is_valid = col("fault").isNull()
    return typed.withColumn("fault", fault).select(
        *passthrough_columns,
        (~is_valid).alias("is_corrupt"),
        "fault",
        *(when(is_valid, col(name)).alias(name) for name in change_columns),
    )


def decode_for_quarantine(messages: DataFrame, topic: str = INVOICE_TOPIC) -> DataFrame:
    """Run ``decode_changes`` for storage, keeping the raw key and value only for corrupt messages."""
    raw_columns = {
        name: when(col("is_corrupt"), col(name)) for name in ("msg_key", "msg_value")
    }
    return decode_changes(messages, topic).withColumns(raw_columns)


def change_message_columns(
    op: Column, lsn: Column, committed_at: str | None = None
) -> dict[str, Column]:
    """Build ``msg_key`` and ``msg_value`` for an ``op`` change to each invoice row. The encoding round-trips exactly."""
    key = struct("invoice_id")
    after_image = struct(
        "invoice_id",
        to_epoch_micros("issue_date").alias("issue_date"),
        "issuer_id",
        "receiver_id",
        col("amount_usd").cast("string").alias("amount_usd"),
    )
    timestamp_field = (
        {"ts_ms": call_function("div", to_epoch_micros(committed_at), lit(1000))}
        if committed_at
        else {}
    )
    row_images = {
        "before": when(op == DELETE, key),
        "after": when(op != DELETE, after_image),
    }
    payload = build_struct(
        **row_images, source=build_struct(lsn=lsn, **timestamp_field), op=op
    )
    value = to_json(build_struct(payload=payload), {"ignoreNullFields": "false"})
    return {"msg_key": to_json(key).cast("binary"), "msg_value": value.cast("binary")}


def encode_changes(
    invoices: DataFrame, topic: str = INVOICE_TOPIC, op: str = SNAPSHOT, lsn: int = 0
) -> DataFrame:
    """Encode each invoice as a record with ``topic``, ``msg_key`` and ``msg_value``.

    The default LSN is lower than any real one, so a snapshot never overrides a later change. Changes with the
    same invoice id and LSN are treated as duplicates.
    """
    if op not in OPS:
        raise ValueError(f"op must be one of {', '.join(OPS)}, got {op!r}")
    record_columns = {"topic": lit(topic), **change_message_columns(lit(op), lit(lsn))}
    return invoices.withColumns(record_columns).select(*record_columns)


def topic_message_counts(messages: DataFrame) -> DataFrame:
    """Count each topic's total messages (from partition end offsets) and those still retained."""
    partitions = messages.groupBy("topic", "msg_partition").agg(
        (F.max("msg_offset") + 1).alias("end_offset"),
        count("*").alias("retained"),
        count_if(col("msg_value").isNull()).alias("tombstones"),
    )
    return partitions.groupBy("topic").agg(
        count("*").alias("partition_count"),
        F.sum("end_offset").alias("total_messages"),
        F.sum("retained").alias("retained_messages"),
        F.sum("tombstones").alias("tombstones"),
        (F.sum("end_offset") - F.sum("retained")).alias("expired_messages"),
    )


def corrupt_message_report(messages: DataFrame) -> DataFrame:
    """Report the message count, daily share and an example partition and offset per UTC send date and fault."""
    counts = (
        decode_changes(messages)
        .groupBy(utc_date("msg_timestamp").alias("sent_on"), "fault")
        .agg(
            count("*").alias("message_count"),
            F.min(struct("msg_partition", "msg_offset")).alias("example"),
        )
    )
    # Each day has one row per fault type, which bounds the window partition size.
    share = col("message_count") / F.sum("message_count").over(
        Window.partitionBy("sent_on")
    )
    report = counts.select(
        "sent_on", "fault", "message_count", share.alias("share_of_day"), "example.*"
    )
    return report.filter(col("fault").isNotNull())

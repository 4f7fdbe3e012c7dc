"""Recover messages corrupted by two producer misconfigurations: binary-encoded amounts and missing envelopes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    conv,
    json_object_keys,
    length,
    lit,
    lpad,
    ltrim,
    struct,
    try_to_binary,
    when,
)

from ledgerlake.functions.documents import with_parsed_json
from ledgerlake.functions.money import CENT
from ledgerlake.functions.text_forms import parse_amount
from ledgerlake.operators.change_log import CHANGE_COLUMNS
from ledgerlake.operators.messages import (
    DELETE,
    PAYLOAD_DDL,
    message_text,
    extract_change_columns,
)
from ledgerlake.schemas import AMOUNT

BASE64_PATTERN = r"\A[A-Za-z0-9+/]++={0,2}\z"
# Enough hex digits to hold any amount while still fitting in a signed 64-bit integer.
_DIGITS = 14


def decode_binary_amount(encoded: Column) -> Column:
    """Decode an amount from Base64 big-endian two's-complement cents; return null if invalid or too large."""
    hex_digits = F.hex(
        try_to_binary(
            when(encoded.rlike(BASE64_PATTERN) & (length(encoded) % 4 == 0), encoded),
            lit("base64"),
        )
    )
    is_negative = hex_digits >= "8"
    sign_digit = when(is_negative, "F").otherwise("0")
    significant_digits = ltrim(hex_digits, sign_digit)
    unsigned = conv(lpad(significant_digits, _DIGITS, sign_digit), 16, 10).cast("long")
    cents = unsigned - when(is_negative, 16**_DIGITS).otherwise(0)
    return when(
        length(significant_digits) <= _DIGITS, (cents * lit(CENT)).try_cast(AMOUNT)
    )


def repair_messages(corrupt_messages: DataFrame) -> DataFrame:
    """Add ``is_recovered``, ``repair`` and the change columns (null if unrecoverable) to corrupt messages.

    ``repair`` is ``envelope`` for a missing envelope, ``amount`` for a binary-encoded amount, or ``both``.
    No other repairs are attempted.
    """
    schema_ddl = f"payload struct<{PAYLOAD_DDL}>, {PAYLOAD_DDL}"
    parsed = with_parsed_json(corrupt_messages, "value", message_text(), schema_ddl)
    value = col("value")
    is_bare_payload = value.isNotNull() & ~array_contains(
        json_object_keys(message_text()), "payload"
    )
    payload = when(is_bare_payload, value.dropFields("payload")).otherwise(
        value.payload
    )
    original = struct(*corrupt_messages.columns).alias("original")
    unwrapped = parsed.select(
        original, is_bare_payload.alias("is_bare"), payload.alias("payload")
    )

    amount = col("payload.after.amount_usd")
    # The parser returns the JSON boolean true as the string "true", which is also valid Base64.
    is_boolean_literal = (amount == "true") & col("original.msg_value").cast(
        "string"
    ).rlike(r'"amount_usd"\s*:\s*true')
    is_binary = (col("payload.op") != DELETE) & parse_amount(amount).isNull()
    changes = extract_change_columns(
        unwrapped.withColumn("is_binary", is_binary),
        coalesce(
            parse_amount(amount),
            when(~is_boolean_literal, decode_binary_amount(amount)),
        ),
    )
    repair_type = (
        when(~col("is_bare"), "amount")
        .when(col("is_binary"), "both")
        .otherwise("envelope")
    )
    is_recovered = ~col("is_corrupt")
    status_columns = is_recovered.alias("is_recovered"), when(
        is_recovered, repair_type
    ).alias("repair")
    return changes.select("original.*", *status_columns, *CHANGE_COLUMNS)

"""Tests for joins with a caller-supplied source."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, regexp_substr, upper

from ledgerlake.operators.any_source import join_source
from ledgerlake.operators.portal import with_portal_mentions
from tests.support import at, collect_by_key, create_dataframe, invoice


@pytest.fixture
def invoices(spark):
    return create_dataframe(
        spark,
        "invoices",
        [invoice(1, 7), invoice(2, None), invoice(3, 7), invoice(4, 8)],
    )


def test_counts_record_once_per_distinct_join_key(spark, invoices):
    calls = spark.createDataFrame(
        [([7, 7, None, 9], 5), ([7], 1), ([], 2), (None, 3)],
        "about array<int>, minutes int",
    )
    features = {"calls": count("*"), "longest": F.max("minutes")}
    joined = join_source(
        invoices, calls, col("about"), "issuer_id", features, defaults={"calls": 0}
    )
    assert joined.columns == [*invoices.columns, *features]
    assert collect_by_key(joined.select("invoice_id", *features)) == {
        1: (2, 5),
        2: (0, None),
        3: (2, 5),
        4: (0, None),
    }


def test_accepts_string_keys_and_rejects_column_name_collisions(spark, invoices):
    invoice_codes = invoices.select(
        "invoice_id", concat(lit("N"), col("invoice_id").cast("string")).alias("code")
    )
    letters = spark.createDataFrame(
        [("about n2",), ("about n2",), (None,)], "body string"
    )
    join_key = upper(regexp_substr("body", lit("n[0-9]")))
    joined = join_source(
        invoice_codes, letters, join_key, "code", {"letters": count("*")}
    )
    assert collect_by_key(joined.drop("code")) == {1: None, 2: 2, 3: None, 4: None}
    with pytest.raises(ValueError, match="code"):
        join_source(invoice_codes, letters, join_key, "code", {"code": count("*")})


def test_portal_mentions_only_match_integer_ids_in_top_level_array(spark, invoices):
    # The edge-case and malformed entries are synthetic.
    bodies = [
        '{"type": "invoice_viewed", "invoice_ids": [1, 1, "2", 3.0, [4], {"id": 4}, null, 99999999999999999999]}',
        '{"invoice_ids": ["x", 1, 3], "type": "Invoice_viewed"}',
        '{"invoice_ids": 4, "more": {"invoice_ids": [4]}}',
        '{"invoice_ids": [4]} {}',
        '[{"invoice_ids": [4]}]',
    ]
    log = create_dataframe(
        spark,
        "portal_activity",
        2 * [(n, at(f"2024-01-0{n + 1}"), body) for n, body in enumerate(bodies)],
    )
    result = collect_by_key(with_portal_mentions(invoices.select("invoice_id"), log))
    assert result == {
        1: (2, at("2024-01-01")),
        2: (0, None),
        3: (1, None),
        4: (0, None),
    }

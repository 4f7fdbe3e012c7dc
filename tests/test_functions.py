"""Tests for timestamp, money, text parsing and JSON column expressions."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from ledgerlake.functions import dates, money
from ledgerlake.functions.documents import with_parsed_json
from ledgerlake.functions.text_forms import parse_amount, parse_id, parse_time
from tests.odd_tables import TIMES
from tests.support import EPOCH, at, collect_by_key, create_dataframe, invoice

MAX_AMOUNT = Decimal("9999999999.99")


def _create_text_df(spark, texts):
    return spark.createDataFrame([(text,) for text in texts], "text string")


@pytest.mark.parametrize(
    "text",
    ["", None, "2024-1-5", "20240105", "2023-02-29", "2024-01-05 ", "2024-01-01'; --"],
)
def test_rejects_invalid_run_dates(text):
    with pytest.raises(ValueError):
        dates.parse_date(text)


def test_month_arithmetic_crosses_year_boundaries():
    assert dates.month_start("2023-12-31", 1) == date(2024, 1, 1)
    assert dates.trailing_month_range("2024-01-15", 14) == (
        date(2022, 12, 1),
        date(2024, 1, 1),
    )


def test_rejects_timezone_aware_timestamps(spark):
    with pytest.raises(ValueError, match="without a zone"):
        dates.timestamp_literal("2024-01-01 00:00:00+02:00")


def test_epoch_conversion_ignores_session_timezone(spark):
    times = [*map(at, TIMES), datetime.min, datetime.max]
    invoices = create_dataframe(
        spark, "invoices", [invoice(n, issued=time) for n, time in enumerate(times)]
    )
    micros = dates.to_epoch_micros("issue_date")
    formatted = dates.format_micros(col("issue_date"))
    assert collect_by_key(
        invoices.select(
            "issue_date", micros, dates.from_epoch_micros(micros), formatted
        )
    ) == {
        time: (
            (time - EPOCH) // timedelta(microseconds=1),
            time,
            time.isoformat(" ", "microseconds"),
        )
        for time in times
    }


def test_out_of_range_epoch_values_return_null(spark):
    out_of_range = [
        dates.from_epoch_micros(lit(n))
        for n in (dates.MIN_EPOCH_MICROS - 1, dates.MAX_EPOCH_MICROS + 1)
    ]
    assert set(
        spark.range(1)
        .select(*out_of_range, dates.from_epoch_millis(lit(2**62)))
        .first()
    ) == {None}


@pytest.mark.parametrize("first", [-(10**12) + 1, -50_000, 10**12 - 100_000])
def test_cents_conversion_round_trips_exactly(spark, first):
    cents = spark.range(first, first + 100_000)
    assert cents.filter(
        ~money.to_cents(money.from_cents(col("id"))).eqNullSafe(col("id"))
    ).isEmpty()


def test_amount_total_is_exact_to_the_cent(spark):
    rng = Random(0)
    amounts = [
        Decimal(rng.randrange(-(10**12) + 1, 10**12)) / 100 for _ in range(500)
    ] + [MAX_AMOUNT, -MAX_AMOUNT]
    invoices = create_dataframe(
        spark,
        "invoices",
        [invoice(n, amount=amount) for n, amount in enumerate(amounts)],
    )
    sums = invoices.agg(
        *map(money.amount_total, (None, col("amount_usd") < 0, lit(False)))
    )
    assert tuple(sums.first()) == (
        sum(amounts),
        sum(amount for amount in amounts if amount < 0),
        0,
    )


def test_amount_total_supports_cents_beyond_int64_range(spark):
    count = 10_000_000
    assert count * MAX_AMOUNT * 100 > 2**63
    assert (
        spark.range(count).agg(money.amount_total(amount=lit(MAX_AMOUNT))).first()[0]
        == count * MAX_AMOUNT
    )


@pytest.mark.parametrize(
    ("parse", "valid", "invalid"),
    [
        (
            parse_id,
            {" 007 ": 7, "9" * 18: 10**18 - 1},
            ["", "-1", "+1", "1.0", "1 2", "\t1", "1\n", "١", "1" * 19],
        ),
        (
            parse_amount,
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "+7": 7,
                "9999999999.994": MAX_AMOUNT,
            },
            ["9999999999.995", "1e3", ".5", "5.", "1,000", "NaN", "9" * 50],
        ),
        (
            parse_time,
            {
                "2024-02-29": at("2024-02-29"),
                "2023-03-12T02:30:00.5": at("2023-03-12 02:30:00.5"),
            },
            [
                "2023-02-29",
                "0000-01-01",
                "2024-1-5",
                "2024-01-05 24:00:00",
                "2024-01-05 10:00",
                "2024-01-05 10:00:00Z",
            ],
        ),
    ],
)
def test_parsers_only_accept_supported_formats(spark, parse, valid, invalid):
    expected = valid | dict.fromkeys([*invalid, None])
    assert (
        collect_by_key(
            _create_text_df(spark, expected).select("text", parse(col("text")))
        )
        == expected
    )


def test_entire_document_must_be_valid_json(spark):
    # The malformed documents are synthetic.
    malformed = [
        '{"id": 1',
        '{"id": 1} x',
        '{"id": 1}}',
        "{'id': 1}",
        '{"id": "a", "n": }',
        "",
        None,
    ]
    malformed += [
        '{"id": 1},"x":1',
        '{"id": 1},"ended":true} junk',
        '{"id": 1},{}',
        '[{"id": 1}]',
    ]
    expected = dict.fromkeys(malformed) | {
        ' { "other": [{}], "n": 2, "id": 1 } ': {"id": 1, "n": 2},
        '{"id": "1", "n": 2}': {"id": None, "n": 2},
        '{"id": 1.5, "n": 2}': {"id": None, "n": 2},
        '{"id": {"n": 3}, "n": 2}': {"id": None, "n": 2},
        '{"id": 99999999999999999999, "n": 2}': {"id": None, "n": 2},
    }
    assert (
        collect_by_key(
            with_parsed_json(
                _create_text_df(spark, expected),
                "parsed",
                col("text"),
                "id long, n long",
            )
        )
        == expected
    )

"""Generate mock customers and invoices at any scale.

Every value is derived from a hash of the seed, column name and row id. Unlike ``rand``, this is
deterministic regardless of partitioning or task retries.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    pmod,
    timestamp_add,
    xxhash64,
)

from ledgerlake.functions.dates import timestamp_literal
from ledgerlake.functions.money import from_cents
from ledgerlake.schemas import ID
from ledgerlake.session import tasks_for

DEFAULT_CUSTOMERS = 1_000
DEFAULT_INVOICES = 50_000
HISTORY = timedelta(days=730)
MAX_CENTS = 10_000_000 * 100
ROWS_PER_TASK = 5_000_000

# Components of a synthetic company name, such as "Ashford Freight Ltd".
PLACE_STARTS = "Alder Ash Birch Black Bright Clear Elm Fair Fox Glen Green High Iron Oak Red Stone".split()
PLACE_ENDS = "bank bridge brook bury dale field ford gate haven hill mere port ridge ton well wood".split()
TRADES = "Analytics Builders Catering Energy Foods Freight Glass Labs Marine Media Print Textiles".split()
LEGAL_FORMS = ("& Co", "Corp", "Group", "Holdings", "Inc", "LLC", "Ltd", "Partners")


def _generate_ids(spark: SparkSession, count: int) -> DataFrame:
    if count < 0:
        raise ValueError(f"the number of rows cannot be negative, got {count}")
    return spark.range(
        1, count + 1, numPartitions=tasks_for(spark, count, ROWS_PER_TASK)
    )


def _random_int(seed: int, column: str, choices: int) -> Column:
    """Return a deterministic, uniformly distributed integer from 0 to ``choices - 1`` for each id."""
    return pmod(xxhash64(lit(seed).cast(ID), lit(column), "id"), lit(choices))


def mock_customers(
    spark: SparkSession, count: int = DEFAULT_CUSTOMERS, seed: int = 0
) -> DataFrame:
    """Generate customers 1 to ``count`` with synthetic company names, which are not necessarily unique."""

    def random_word(part: str, words: Sequence[str]) -> Column:
        return lit(list(words))[_random_int(seed, part, len(words))]

    place = concat(random_word("start", PLACE_STARTS), random_word("end", PLACE_ENDS))
    name = concat_ws(
        " ", place, random_word("trade", TRADES), random_word("form", LEGAL_FORMS)
    )
    return _generate_ids(spark, count).select(
        col("id").alias("customer_id"), name.alias("customer_name")
    )


def mock_invoices(
    spark: SparkSession,
    end_time: str | datetime,
    count: int = DEFAULT_INVOICES,
    customers: int = DEFAULT_CUSTOMERS,
    seed: int = 0,
) -> DataFrame:
    """Generate invoices 1 to ``count`` between distinct customers, dated in the two years before ``end_time``."""
    if customers < 2:
        raise ValueError(f"invoices need at least 2 customers, got {customers}")
    last_second = (
        datetime.fromisoformat(str(end_time)) - timedelta(microseconds=1)
    ).replace(microsecond=0)
    age_seconds = _random_int(seed, "issue_date", int(HISTORY.total_seconds()))
    issuer = _random_int(seed, "issuer_id", customers) + 1
    # Exclude the issuer when sampling the receiver: ids at or above the issuer's are shifted up by one.
    receiver_index = _random_int(seed, "receiver_id", customers - 1) + 1
    return _generate_ids(spark, count).select(
        col("id").alias("invoice_id"),
        timestamp_add("SECOND", -age_seconds, timestamp_literal(last_second)).alias(
            "issue_date"
        ),
        issuer.alias("issuer_id"),
        (receiver_index + (receiver_index >= issuer).cast("int")).alias("receiver_id"),
        from_cents(_random_int(seed, "amount_usd", MAX_CENTS) + 1).alias("amount_usd"),
    )

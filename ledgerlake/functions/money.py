"""Exact money arithmetic. Amounts are ``decimal(12,2)`` and totals are ``decimal(22,2)``."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, shiftright, when

from ledgerlake.schemas import AMOUNT, TOTAL

CENT = Decimal("0.01")

_LOW_BITS = 20


def coalesce_zero(amount: Column | str) -> Column:
    """Cast an amount to the ``TOTAL`` type, replacing null with 0.00."""
    return coalesce(amount, lit(0)).cast(TOTAL)


def to_cents(amount: Column | str) -> Column:
    """Convert an amount to integer cents. A double has enough precision to preserve all twelve digits."""
    amount = col(amount) if isinstance(amount, str) else amount
    return rint(amount.cast("double") * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a decimal amount."""
    return (cents * lit(CENT)).cast(AMOUNT)


def amount_total(
    where: Column | None = None, amount: Column | str = "amount_usd"
) -> Column:
    """Return the exact sum of the amounts in rows matching ``where``, or 0.00 if none match.

    Spark stores a sum of more than 18 digits as bytes that it decodes and encodes for every row, which
    takes as long as the rest of the monthly summary. To avoid this, sum the high and low bits of the
    cents as two separate integers. Neither can overflow below eight trillion rows per group.
    """
    cents = to_cents(amount) if where is None else when(where, to_cents(amount))
    high_sum = F.sum(shiftright(cents, _LOW_BITS))
    low_sum = F.sum(cents.bitwiseAND(2**_LOW_BITS - 1))
    return coalesce_zero(high_sum * lit(CENT * 2**_LOW_BITS) + low_sum * lit(CENT))


def total(column: str, where: Column | None = None) -> Column:
    """Sum a column of totals. Like ``amount_total``, but supports the wider decimal type."""
    return coalesce_zero(F.sum(column if where is None else when(where, col(column))))

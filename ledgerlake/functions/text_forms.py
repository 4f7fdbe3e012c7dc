"""Parsers for the accepted string formats of ids, timestamps and amounts.

Spark's casts are far more permissive (exponents, ``NaN``, time zone suffixes, one-digit months), so
input is validated against a regex before casting. Each parser returns null for invalid input.
"""

from pyspark.sql import Column
from pyspark.sql.functions import trim, when
from pyspark.sql.types import DataType

from ledgerlake.schemas import AMOUNT, ID, TIME

ID_PATTERN = r"[0-9]{1,18}"
AMOUNT_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_OF_DAY_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
TIMESTAMP_PATTERN = f"{DATE_PATTERN}([ T]{TIME_OF_DAY_PATTERN})?"


def _parse(text: Column, pattern: str, data_type: DataType) -> Column:
    trimmed = trim(text)
    return when(trimmed.rlike(rf"\A{pattern}\z"), trimmed.try_cast(data_type))


def is_missing(text: Column) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return text.isNull() | (trim(text) == "")


def parse_id(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits as a 64-bit id."""
    return _parse(text, ID_PATTERN, ID)


def parse_time(text: Column) -> Column:
    """Parse a valid calendar date with an optional time of day, up to microsecond precision."""
    return _parse(text, TIMESTAMP_PATTERN, TIME)


def parse_amount(text: Column) -> Column:
    """Parse a plain decimal string and round it to cents, half away from zero. Return null on overflow."""
    return _parse(text, AMOUNT_PATTERN, AMOUNT)

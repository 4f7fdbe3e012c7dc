"""Text normalisation that preserves accents and other non-ASCII characters."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, translate, trim


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def collapse_spaces(text: Column) -> Column:
    """Trim leading and trailing spaces and collapse consecutive spaces into one."""
    return regexp_replace(trim(text), " {2,}", " ")

"""Strict JSON parsing against a fixed schema."""

from secrets import token_hex

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    try_parse_json,
    try_variant_get,
    when,
)

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}
# The sentinel field name is random so that input data cannot forge it.
_SENTINEL = f"m{token_hex(6)}"


def with_parsed_json(
    df: DataFrame, output_column: str, text: Column, fields_ddl: str
) -> DataFrame:
    """Parse the JSON object in ``text`` into a struct column with the fields in ``fields_ddl``.

    The column is null unless the entire string is valid JSON. A type mismatch nulls only the affected
    field, and undeclared fields are ignored. Also supports streaming DataFrames.
    """
    # from_json ignores trailing content after the first value. To detect it, wrap the text in an array with a
    # sentinel as the second element: the parser finds it there only if the text is exactly one value.
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    parsed = from_json(
        wrapped,
        f"{_SENTINEL} array<struct<{fields_ddl}, {_SENTINEL} boolean>>, flawed string",
        _JSON_OPTIONS,
    )
    # Use a generator to block predicate pushdown. With a plain projection, each pushed-down filter
    # would parse the text again.
    df = df.withColumn(output_column, explode(array(parsed)))
    # A corrupt record is either a type mismatch or a syntax error; a second parse distinguishes them.
    elements = col(output_column)[_SENTINEL]
    corrupt_record = col(output_column).flawed
    is_valid_json = get(elements, 1)[_SENTINEL] & (
        corrupt_record.isNull() | try_parse_json(corrupt_record).isNotNull()
    )
    return df.withColumn(
        output_column, when(is_valid_json, get(elements, 0).dropFields(_SENTINEL))
    )


def parse_strict_variant(text: Column) -> Column:
    """Parse ``text`` as a variant, returning null unless it is exactly one JSON value with no duplicate keys."""
    # The parser ignores trailing content, so parse twice: no trailing content is valid in both an array and an object.
    in_array = try_parse_json(concat(lit("["), text, lit("]")))
    in_object = try_parse_json(concat(lit('{"value":'), text, lit("}")))
    return when(in_array.isNotNull(), try_variant_get(in_object, "$.value", "variant"))

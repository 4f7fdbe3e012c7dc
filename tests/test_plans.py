"""Check that every plan with an equivalent SQL query returns the same rows as DuckDB."""

import re
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import pytest

from ledgerlake.catalog import PLAN_REGISTRY
from tests.support import assert_matches_sql


def _get_sql_statement(name: str) -> str | None:
    module = f"{PLAN_REGISTRY[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


SQL_STATEMENTS = {
    name: statement for name in PLAN_REGISTRY if (statement := _get_sql_statement(name))
}


def _get_documented_columns(name: str) -> list[str]:
    docs = Path(__file__).parents[1].joinpath("docs", "analyses.md").read_text()
    columns_match = re.search(
        rf"\*\*{name}\*\*.*?- Gives ((?:`\w+`,?\s+)+)", docs, re.DOTALL
    )
    return re.findall(r"\w+", columns_match[1])


@pytest.mark.parametrize("name", PLAN_REGISTRY)
def test_plan_has_documented_columns_and_matches_sql(
    spark, small_dir, partitioned_dir, name
):
    result = PLAN_REGISTRY[name](spark, partitioned_dir)
    assert result.columns == _get_documented_columns(name)
    if name in SQL_STATEMENTS:
        assert_matches_sql(result, small_dir, SQL_STATEMENTS[name])


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_plan_matches_sql_on_edge_cases(spark, odd_dir, tiny_slices, name):
    assert_matches_sql(
        PLAN_REGISTRY[name](spark, odd_dir), odd_dir, SQL_STATEMENTS[name], min_rows=1
    )

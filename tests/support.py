"""Test data builders and result comparison helpers."""

import json
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import assert_true
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerlake.schemas import INVOICE_COLUMNS, INVOICE_TOPIC, TABLES

EPOCH = datetime(1970, 1, 1)


def at(text: str | datetime) -> datetime:
    return datetime.fromisoformat(str(text))


def invoice(
    invoice_id, issuer=1, receiver=2, amount="10.00", issued="2024-01-15 12:00:00"
) -> tuple:
    return invoice_id, at(issued), issuer, receiver, Decimal(amount)


def envelope(
    op: str,
    lsn: int,
    row: tuple,
    committed_at: str | datetime | None = "2024-01-20",
    **overrides,
) -> bytes:
    """Build a CDC message for an ``invoice`` row; ``overrides`` replaces fields in its after image."""
    after = dict(zip(INVOICE_COLUMNS, row))
    after |= {
        "issue_date": (row[1] - EPOCH) // timedelta(microseconds=1),
        "amount_usd": str(row[4]),
    } | overrides
    source = {"lsn": lsn}
    if committed_at:
        source["ts_ms"] = (at(committed_at) - EPOCH) // timedelta(milliseconds=1)
    images = (
        {"before": {"invoice_id": row[0]}, "after": None}
        if op == "d"
        else {"before": None, "after": after}
    )
    return json.dumps(
        {"schema": None, "payload": {**images, "source": source, "op": op}}
    ).encode()


def make_message(
    offset: int,
    value: bytes | None,
    partition=0,
    topic=INVOICE_TOPIC,
    sent="2024-01-20",
) -> tuple:
    return offset, topic, partition, None, value, at(sent).replace(tzinfo=UTC), 0


def messages(*values: bytes | None) -> list[tuple]:
    return [make_message(offset, value) for offset, value in enumerate(values)]


def _to_arrow_table(table_name: str, records: list[tuple]) -> pa.Table:
    schema = to_arrow_schema(TABLES[table_name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, record, strict=True)) for record in records], schema
    )


def create_dataframe(
    spark: SparkSession, table_name: str, records: list[tuple]
) -> DataFrame:
    return spark.createDataFrame(
        _to_arrow_table(table_name, records), TABLES[table_name]
    )


def write_tables(folder: Path, **records: list[tuple]) -> str:
    """Write every table to ``folder`` as Parquet; omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table_name in TABLES:
        pq.write_table(
            _to_arrow_table(table_name, records.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def rows(df: DataFrame) -> Counter:
    """Collect a DataFrame as a multiset of tuples."""
    return Counter(_to_tuples(df.toArrow()))


def _run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return _to_tuples(_run_duckdb_query(data_dir, sql))


def assert_matches_sql(
    df: DataFrame, data_dir: str, sql: str, *, min_rows: int = 0
) -> None:
    """Assert that column names, types and rows match the DuckDB query, comparing doubles approximately."""
    actual = df.toArrow()
    expected = _run_duckdb_query(data_dir, sql)
    assert actual.schema.names == expected.schema.names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert (
        len(actual) == len(expected) >= min_rows
    ), f"{len(actual)} rows instead of {len(expected)}"
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if field.type != pa.float64()
    ]
    for actual_row, expected_row in zip(
        _to_tuples(actual.sort_by(sort_keys)), _to_tuples(expected.sort_by(sort_keys))
    ):
        approx_row = tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        )
        assert actual_row == approx_row, f"{actual_row} != {expected_row}"


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def recorded_plans(spark: SparkSession, folder: Path) -> Iterator[list[str]]:
    """Capture the block's query and write physical plans via an event log in a new folder; populated on exit."""
    folder.mkdir()
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    plans = []
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_uri = jvm.java.net.URI(folder.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log", jvm.scala.Option.empty(), log_uri, conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield plans
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / "log").read_bytes().splitlines())
    plans += [
        event["physicalPlanDescription"]
        for event in events
        if event["Event"].endswith("SQLExecutionStart")
    ]


def list_parquet_files(folder: Path | str) -> set[Path]:
    return set(Path(folder).rglob("*.parquet"))


def corrupt_files(files: Iterable[Path]) -> None:
    """Make files unreadable, so that a query fails unless it skips them."""
    for path in files:
        path.write_bytes(b"not Parquet")


def inject_row_failure(df: DataFrame, condition: Column) -> DataFrame:
    """Return a DataFrame that raises when it evaluates a row matching ``condition``."""
    return df.where(assert_true(~condition, "stopped by the test").isNull())


def inject_transient_failures(df: DataFrame) -> DataFrame:
    """Return the same rows, but make every task fail on its first attempt."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost by the test")

    return df.mapInArrow(fail_once, df.schema)


def collect_by_key(df: DataFrame) -> dict:
    """Map the first column, which must be unique, to the remaining value (or a tuple if there are several)."""
    records = _to_tuples(df.toArrow())
    values_by_key = {
        key: values[0] if len(values) == 1 else tuple(values)
        for key, *values in records
    }
    assert len(values_by_key) == len(records)
    return values_by_key

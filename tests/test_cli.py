"""End-to-end CLI tests that chain commands as an operator would."""

import shlex
from collections import Counter

import pytest

from ledgerlake import cli
from ledgerlake.operators.summary import monthly_summary, trailing_summary
from ledgerlake.sources.tables import read_table
from tests.support import rows


@pytest.fixture(scope="module")
def run(spark):
    def run_command(command_line: str) -> None:
        args = cli.build_parser().parse_args(shlex.split(command_line))
        args.action(spark, args)

    return run_command


@pytest.fixture(scope="module")
def data(run, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("seeded")
    run(f"seed --data {data_dir} --customers 5 --invoices 200 --end-time 2024-02-01")
    return str(data_dir)


@pytest.fixture
def invoices(spark, data):
    return read_table(spark, data, "invoices")


@pytest.fixture
def january(invoices):
    return rows(monthly_summary(invoices).filter("issue_date_yearmonth = '2024-01-01'"))


@pytest.mark.parametrize("dates", ["", "2024-02-30", "2024-01-01 yesterday"])
def test_missing_or_invalid_run_date_exits_before_spark_starts(dates):
    with pytest.raises(SystemExit, match="2"):
        cli.main(shlex.split(f"export --data data --summary summary {dates}"))


@pytest.mark.parametrize("command", ["export", "refresh"])
def test_exported_month_can_be_queried(spark, run, data, root, january, command):
    run(f"{command} --data {data} --summary {root}/summary 2024-01-31")
    run(
        f"sql --summary {root}/summary --result {root}/answer 'SELECT * FROM invoice_by_business'"
    )
    assert rows(spark.read.parquet(f"{root}/answer")) == january != Counter()


def test_lookup_prints_indexed_invoice(run, data, root, invoices, capsys):
    run(f"index --data {data} --store {root}")
    run(f"lookup --store {root} 17")
    assert (
        str(invoices.filter("invoice_id = 17").first().amount_usd)
        in capsys.readouterr().out
    )


def test_stream_that_reads_tables_requires_data_option(run, root):
    with pytest.raises(SystemExit, match="needs --data"):
        run(f"stream feed --folder {root}/topic --output {root}/feed")


def test_plan_accepts_command_line_parameters(spark, run, data, root, invoices):
    run(
        f"run trailing_summary --data {data} --set as_of=2023-06-30 --set months=2 --result {root}"
    )
    assert rows(spark.read.parquet(root)) == rows(
        trailing_summary(invoices, "2023-06-30", 2)
    )

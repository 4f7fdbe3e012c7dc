"""Tests for batch tables, keyed tables, the invoice lookup store and scratch space."""

from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerlake.schemas import ID, schema
from ledgerlake.sources.batches import BatchTable
from ledgerlake.sources.invoice_store import InvoiceStore
from ledgerlake.sources.keyed import KeyedTable
from ledgerlake.sources.sorted import KeySet, get_or_create_sorted_table
from ledgerlake.sources.tables import create_table, publish_table
from ledgerlake.workspace import SHARED_DIR_SETTING, ScratchTable, get_shared_dir
from tests.support import (
    collect_by_key,
    list_parquet_files,
    inject_row_failure,
    create_dataframe,
    invoice,
    rows,
    corrupt_files,
)

ENTRY_SCHEMA = schema(key=ID, value=ID)


def _create_updates_df(spark, *records):
    return spark.createDataFrame(
        list(records), "key long, value long, is_deleted boolean"
    )


def test_batch_commit_is_idempotent(spark, root):
    table = BatchTable(spark, root, schema(id=ID))
    assert table.read().isEmpty()
    table.commit(spark.range(2), 0)
    table.commit(spark.range(5), 0)
    table.commit(spark.range(7, 8))
    assert rows(table.read()) == {(0,): 1, (1,): 1, (7,): 1}
    assert rows(table.read_last()) == {(7,): 1}


def test_uncommitted_batch_is_ignored_and_overwritten_on_retry(spark, root):
    table = BatchTable(spark, root, schema(id=ID))
    with pytest.raises(Exception, match="stopped by the test"):
        table.commit(inject_row_failure(spark.range(8), col("id") == 7))
    writer_without_marker = spark.range(8).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer_without_marker.parquet(table.folder(1))
    assert table.read().isEmpty()
    table.commit(spark.range(1), 1)
    assert rows(table.read()) == {(0,): 1}


def test_keyed_table_matches_reference_dict_across_compactions(spark, root):
    rng, keys = Random(2), [None, 1, 2, 3, 4]
    table = KeyedTable(spark, root, ENTRY_SCHEMA, ["key"], combine_every=2)
    states = [{None: 0, 1: 0, 9: 0}]
    table.start_from(spark.createDataFrame(list(states[0].items()), ENTRY_SCHEMA))
    for batch_id in range(7):
        updates = [
            (key, rng.choice([None, batch_id]), rng.random() < 0.3)
            for key in rng.sample(keys, 2)
        ]
        table.merge(_create_updates_df(spark, *updates), batch_id)
        table.merge(_create_updates_df(spark, (9, 9, False)), batch_id)
        deleted_keys = {key for key, _, is_deleted in updates if is_deleted}
        merged = states[-1] | {key: value for key, value, _ in updates}
        states.append(
            {key: value for key, value in merged.items() if key not in deleted_keys}
        )
    assert collect_by_key(table.read()) == states[-1]
    assert [
        collect_by_key(table.read(before=batch_id)) for batch_id in (0, 3, 4, 6)
    ] == [states[batch_id] for batch_id in (0, 3, 4, 6)]
    assert len({Path(name).parent for name in table.read().inputFiles()}) == 3


@pytest.mark.parametrize("combine_every", [1, 32])
def test_stale_version_does_not_overwrite_newer_version(spark, root, combine_every):
    table = KeyedTable(
        spark, root, ENTRY_SCHEMA, ["key"], version="value", combine_every=combine_every
    )
    table.merge(_create_updates_df(spark, (1, 5, True), (2, 5, False)))
    table.merge(_create_updates_df(spark, (1, 4, False), (2, 4, True)))
    assert collect_by_key(table.read()) == {2: 5}


def test_sorted_table_finds_keys_and_prunes_files_by_key_range(spark, root, many_files):
    keys = [None, -(2**63), 2**63 - 1, *range(-50, 5000, 7)]
    table = get_or_create_sorted_table(
        spark.createDataFrame([(key, 0) for key in keys], ENTRY_SCHEMA),
        "key",
        root=root,
    )

    def find_keys(lookup_keys: list) -> set:
        return set(
            collect_by_key(
                table.read(
                    KeySet(
                        spark.createDataFrame(
                            [(key,) for key in lookup_keys], "key long"
                        )
                    )
                )
            )
        )

    assert find_keys([]) == set()
    assert find_keys([*keys[:3], *range(0, 5000, 10)]) == {
        *keys[:3],
        *range(20, 5000, 70),
    }
    corrupt_files(
        path
        for path in list_parquet_files(f"{root}/rows")
        if "part-00000" not in path.name
    )
    assert find_keys([None, -43, -42]) == {None, -43}


def test_publish_replaces_table_only_after_successful_computation(spark, root):
    for size in (5, 3):
        publish_table(spark.range(size), root, "numbers")
    with pytest.raises(Exception, match="stopped by the test"):
        publish_table(
            inject_row_failure(spark.range(8), col("id") == 7), root, "numbers"
        )
    assert rows(spark.read.parquet(f"{root}/numbers")) == rows(spark.range(3))


def test_point_lookup_reads_one_bucket(spark, root):
    invoices = {n: invoice(n, None) for n in [*range(-5, 100), 3_000_000_000]}
    store = InvoiceStore(spark, root)
    store.write(create_dataframe(spark, "invoices", list(invoices.values())), buckets=7)
    assert set(rows(store.find([*invoices, *invoices, 12345]))) == set(
        invoices.values()
    )
    assert store.find([]).isEmpty()
    (bucket,) = {Path(name).parent.name for name in store.find([-5]).inputFiles()}
    corrupt_files(
        path for path in list_parquet_files(root) if path.parent.name != bucket
    )
    assert rows(store.find([-5, -5])) == {invoices[-5]: 1}


def test_lookups_use_latest_store_version(spark, root):
    store = InvoiceStore(spark, root)
    with pytest.raises(FileNotFoundError):
        store.find([1])
    store.write(create_dataframe(spark, "invoices", [invoice(1), invoice(2)]))
    store.write(
        create_dataframe(spark, "invoices", [invoice(1, amount="5.00")]), buckets=3
    )
    assert rows(store.find([1, 2])) == {invoice(1, amount="5.00"): 1}


def test_create_table_fails_if_table_exists(spark, root):
    create_table(spark.range(3), root, "numbers")
    with pytest.raises(Exception, match="already exists"):
        create_table(spark.range(1), root, "numbers")


def test_scratch_table_is_stored_in_shared_dir_and_deleted_on_exit(spark):
    with ScratchTable(spark.range(4), "numbers", sum=F.sum("id")) as table:
        (table_dir,) = {
            Path(name.removeprefix("file://")).parent
            for name in table.rows.inputFiles()
        }
        assert table["sum"] == 6
        assert table_dir.is_relative_to(spark.conf.get(SHARED_DIR_SETTING))
    assert not table_dir.exists()


def test_shared_dir_must_be_configured_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=SHARED_DIR_SETTING):
        get_shared_dir(cluster_session)

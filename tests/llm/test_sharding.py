"""Tests for sharding against a reference implementation that recursively splits hash buckets."""

from collections import Counter
from pathlib import Path

import pytest

from ledgerlake.llm import plans
from ledgerlake.llm.sharding import HASH_BITS, ShardLayout, row_hash, text_bytes
from tests.llm.support import documents, generate_text, collect_records, read_records
from tests.support import collect_by_key, rows


def _expected_shard_sizes(
    entries: list[tuple[int, int]], max_bytes: int, shard_id: int = 1
) -> Counter:
    if (
        sum(size for _, size in entries) <= max_bytes
        or len({hash_value for hash_value, _ in entries}) == 1
    ):
        return Counter((hash_value, size, shard_id) for hash_value, size in entries)
    child_buckets = [
        [
            entry
            for entry in entries
            if entry[0] >> HASH_BITS - shard_id.bit_length() & 1 == bit
        ]
        for bit in (0, 1)
    ]
    return _expected_shard_sizes(
        child_buckets[0], max_bytes, 2 * shard_id
    ) + _expected_shard_sizes(child_buckets[1], max_bytes, 2 * shard_id + 1)


@pytest.mark.parametrize("limit", [700, 20_000])
def test_only_oversized_buckets_are_split(spark, limit):
    corpus_df = documents(
        spark,
        [
            (0 if i % 3 == 0 else i, generate_text(i, 1 + i * i % 90))
            for i in range(450)
        ],
    )
    layout = ShardLayout(corpus_df, limit)
    entries = list(rows(corpus_df.select(row_hash(), text_bytes())).elements())
    assert rows(
        layout.assigned().select(row_hash(), text_bytes(), "shard_id")
    ) == _expected_shard_sizes(entries, limit)
    assert (
        max(
            collect_by_key(layout.manifest().select("shard_id", "shard_bytes")).values()
        )
        <= limit
    )


def test_corpus_growth_moves_rows_only_to_descendant_shards(spark):
    records = [(doc_id, generate_text(doc_id, 20)) for doc_id in range(260)]
    before, after = (
        collect_by_key(
            ShardLayout(documents(spark, records[:num_docs]), 4000).assigned()
        )
        for num_docs in (200, 260)
    )
    assert all(
        bin(after[doc_id][-1]).startswith(bin(shard_id))
        for doc_id, (*_, shard_id) in before.items()
    )
    assert 0 < sum(after[doc_id] != row for doc_id, row in before.items()) < 200


def test_writes_edge_case_documents_unchanged_with_one_file_per_shard(
    spark, odd_documents, root
):
    written_df = ShardLayout(
        odd_documents.withColumn("shard_id", odd_documents.source), 2000
    ).write(root)
    assert rows(written_df.drop("shard_id")) == rows(odd_documents)
    shard_sizes = Counter()
    for (shard_id, size), count in rows(
        written_df.select("shard_id", text_bytes())
    ).items():
        shard_sizes[shard_id] += size * count
    manifest = collect_records(spark.read.parquet(f"{root}/_manifest"))
    assert {entry["shard_id"]: entry["shard_bytes"] for entry in manifest} == dict(
        shard_sizes
    )
    assert all(
        len(list(Path(root, f"shard_id={shard_id}").glob("*.parquet"))) == 1
        for shard_id in shard_sizes
    )
    oversized_shard_ids = [
        entry["shard_id"] for entry in manifest if entry["is_oversized"]
    ]
    assert rows(
        written_df.filter(written_df.shard_id.isin(oversized_shard_ids)).select(
            "doc_id"
        )
    ) == {(8,): 1, (9,): 1}


def test_plan_lists_every_written_document(spark, small_dir):
    expected_sizes = {
        row["doc_id"]: len(row["text"].encode())
        for row in read_records(small_dir, "documents")
    }
    assert (
        collect_by_key(
            plans.write_document_shards(spark, small_dir).select("doc_id", "bytes")
        )
        == expected_sizes
    )


def test_empty_input_produces_no_shards(no_documents, root):
    layout = ShardLayout(no_documents, 10)
    assert layout.write(root).collect() == layout.manifest().collect() == []

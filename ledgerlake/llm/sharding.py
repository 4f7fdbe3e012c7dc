"""Size-bounded sharding using extendible hashing (Fagin, Nievergelt, Pippenger and Strong, 1979).

A shard holds the rows whose hash starts with its prefix. All rows start in one bucket, and a bucket is split on its
next bit only if it exceeds the size limit. As the corpus grows, shards within the limit keep their rows and their id.

The directory is a regular table that maps hash prefixes to shards. A single pass over the row sizes resolves many
bits at once; the few slots that are still oversized get an additional directory level.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    length,
    lit,
    octet_length,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    substring,
    when,
    xxhash64,
)

from ledgerlake.llm.corpus import doc_id, row_struct
from ledgerlake.operators.joins import join_on_id
from ledgerlake.session import shuffle_partitions
from ledgerlake.workspace import ScratchTable

_ID_BITS, _TEXT_BITS = 32, 30
HASH_BITS = _ID_BITS + _TEXT_BITS
_SPARE_BITS = 3


class _Level(NamedTuple):
    bits: int
    slots: DataFrame


def row_hash() -> Column:
    """Hash a row. The high bits depend only on the id; the low bits distinguish rows that share an id."""
    high_bits = shiftrightunsigned(xxhash64(doc_id()), 64 - _ID_BITS)
    low_bits = shiftrightunsigned(xxhash64(doc_id(), "text"), 64 - _TEXT_BITS)
    return shiftleft(high_bits, _TEXT_BITS).bitwiseOR(low_bits).alias("hash")


def text_bytes() -> Column:
    """Return the UTF-8 byte length of a row's text, which is what counts towards the shard size limit."""
    return coalesce(octet_length("text"), lit(0)).cast("long").alias("bytes")


def _hash_prefix(bits: int) -> Column:
    return shiftright("hash", HASH_BITS - bits).alias("slot")


def _assign_slots_to_shards(
    row_sizes: DataFrame, min_depth: int, bits: int, max_bytes: int
) -> DataFrame:
    """Map each ``bits``-bit ``slot`` to the ``shard`` of its shortest prefix that needs no split, or null if none."""
    aggregates = [
        F.sum("bytes").alias("bytes"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    ]
    hash_ranges = row_sizes.withColumns({"low": col("hash"), "high": col("hash")})
    slots = hash_ranges.groupBy(_hash_prefix(bits)).agg(*aggregates)
    slot_with_sentinel = col("slot").bitwiseOR(lit(1 << bits))
    prefixes = [
        shiftright(slot_with_sentinel, bits - depth)
        for depth in range(min_depth, bits + 1)
    ]
    slot_prefixes = slots.withColumn("shard_id", explode(array(*prefixes)))
    buckets = slot_prefixes.groupBy("shard_id").agg(*aggregates)
    eligible_buckets = buckets.filter(
        (col("bytes") <= max_bytes) | (col("low") == col("high"))
    )
    shards = eligible_buckets.select(
        "shard_id", struct("shard_id", col("bytes").alias("shard_bytes")).alias("shard")
    )
    candidates_by_slot = join_on_id(slot_prefixes, shards, "shard_id").groupBy("slot")
    return candidates_by_slot.agg(
        F.min("shard").alias("shard"), F.max("bytes").alias("bytes")
    )


class ShardLayout:
    """Partitions ``documents`` into shards of at most ``max_bytes`` bytes of text.

    A ``shard_id`` is a sentinel 1 bit followed by the shard's hash prefix, so shard n splits into 2n and 2n + 1.

    Null texts count as zero bytes, and null ids are hashed like any other value. A single text, or rows with the same
    id and text, cannot be split; if they exceed the limit they get their own shard, flagged in the manifest. An
    existing ``shard_id`` column is overwritten and all other columns are preserved. Empty input produces no shards.
    """

    def __init__(self, documents: DataFrame, max_bytes: int):
        if max_bytes < 1:
            raise ValueError("max_bytes must be positive")
        self._documents = documents
        self._max_bytes = max_bytes
        self._levels: list[_Level] = []
        with ScratchTable(
            documents.select(row_hash(), text_bytes()), "sizes", total=F.sum("bytes")
        ) as sizes:
            pending, max_slot_bytes, min_depth = sizes.rows, sizes["total"] or 0, 0
            while max_slot_bytes is not None:
                spare_bits = _SPARE_BITS << len(self._levels)
                bits = min(
                    min_depth + (max_slot_bytes // max_bytes).bit_length() + spare_bits,
                    HASH_BITS,
                )
                is_unassigned = col("shard").isNull()
                slots = _assign_slots_to_shards(pending, min_depth, bits, max_bytes)
                level = ScratchTable(
                    slots, "directory", largest=F.max(when(is_unassigned, col("bytes")))
                )
                self._levels.append(
                    _Level(
                        bits, level.rows.filter(~is_unassigned).select("slot", "shard")
                    )
                )
                with_slots = pending.select("hash", "bytes", _hash_prefix(bits))
                pending = join_on_id(
                    with_slots,
                    level.rows.filter(is_unassigned).select("slot"),
                    "slot",
                    "left_semi",
                )
                max_slot_bytes, min_depth = level["largest"], bits + 1

    def manifest(self) -> DataFrame:
        """Return one row per shard: ``shard_id``, bit ``depth`` and ``prefix``, ``shard_bytes``, ``is_oversized``."""
        shards = (
            reduce(DataFrame.union, (level.slots for level in self._levels))
            .select("shard.*")
            .distinct()
        )
        prefix = substring(F.bin("shard_id"), 2, HASH_BITS)
        return shards.select(
            "shard_id",
            length(prefix).alias("depth"),
            prefix.alias("prefix"),
            "shard_bytes",
            (col("shard_bytes") > self._max_bytes).alias("is_oversized"),
        )

    def assigned(self) -> DataFrame:
        """Return the documents with their assigned ``shard_id``."""
        rows = self._documents.select(
            row_hash(), row_struct(), lit(None).cast("long").alias("shard_id")
        )
        for bits, slots in self._levels:
            joined = join_on_id(rows.select("*", _hash_prefix(bits)), slots, "slot")
            rows = joined.select(
                "hash", "row", coalesce("shard_id", "shard.shard_id").alias("shard_id")
            )
        return rows.select(
            col("row").withField("shard_id", col("shard_id")).alias("row")
        ).select("row.*")

    def write(self, path: str) -> DataFrame:
        """Write one Parquet file per shard and then ``_manifest`` under a new ``path``; return the stored rows."""
        manifest, rows = self.manifest(), self.assigned()
        # Shards at the same depth have consecutive ids, so round-robin assignment balances the partitions.
        num_partitions = shuffle_partitions(rows.sparkSession)
        repartitioned = rows.repartitionById(
            num_partitions, (col("shard_id") % num_partitions).cast("int")
        )
        repartitioned.sortWithinPartitions("shard_id", "doc_id").write.parquet(
            path, partitionBy="shard_id", compression="zstd"
        )
        manifest.write.parquet(f"{path}/_manifest")
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

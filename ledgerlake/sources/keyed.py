"""A merge-on-read Parquet table that supports upserts and deletes by key.

Plain Parquet has no row-level updates, and rewriting a large table for every micro-batch is too
expensive. Instead, each batch writes only its own updates, and reads apply the latest update per key
on top of the last snapshot. Batches are compacted in tiers and eventually into a new snapshot, so a
read opens only a few dozen directories no matter how long the stream has been running.

The format is readable only through this class. Output for other engines is published separately.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from ledgerlake.functions.rows import values_at_max
from ledgerlake.schemas import FLAG, schema
from ledgerlake.sources.batches import BATCH_COLUMN, BatchTable
from ledgerlake.sources.folders import find
from ledgerlake.sources.sorted import KeySet, SortedTable, join_null_safe

TIERS = 2


class KeyedTable:
    """A table with one row per value of ``keys``. Key columns are nullable.

    For each key, the update with the highest ``version`` (by default, the batch id) takes precedence.
    Deletes are stored as tombstones, so a late-arriving older update cannot restore a deleted row.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        columns: StructType,
        keys: Sequence[str],
        *,
        version: str = BATCH_COLUMN,
        combine_every: int = 32,
    ):
        self.spark = spark
        self.root = root
        self._marked = schema(columns, is_deleted=FLAG)
        self._keys = list(keys)
        self._version = version
        self._combine_every = combine_every
        self._open_snapshot: SortedTable | None = None

    def start_from(self, df: DataFrame) -> None:
        """Write the initial snapshot. Does nothing if a snapshot already exists."""
        if self._last_snapshot() is None:
            self._snapshot(0).write(df.withColumn("is_deleted", lit(False)))

    def next_batch(self) -> int:
        """Return the id that follows the last committed batch."""
        snapshot_id = self._last_snapshot() or 0
        return max(
            (
                batch_id + 1
                for _, batch_ids in self._tiers(snapshot_id)
                for batch_id in batch_ids
            ),
            default=snapshot_id,
        )

    def merge(self, updates: DataFrame, batch_id: int | None = None) -> None:
        """Atomically upsert rows and delete those where ``is_deleted`` is true.

        ``batch_id`` defaults to the next batch id. Does nothing if that batch or a later one is already committed.
        """
        if batch_id is None:
            batch_id = self.next_batch()
        elif batch_id < self.next_batch():
            return
        if "is_deleted" not in updates.columns:
            updates = updates.withColumn("is_deleted", lit(False))
        for tier, committed_ids in self._tiers(self._last_snapshot() or 0):
            tier.commit(updates.sortWithinPartitions(*self._keys), batch_id)
            if len(committed_ids) + 1 < self._combine_every:
                return
            updates = self._newest(tier.read_batches([*committed_ids, batch_id]))
        # Batch ids only increase, so tombstones need to be retained only with a custom version column.
        self._snapshot(batch_id + 1).write(
            self.entries().filter(
                ~col("is_deleted") | lit(self._version != BATCH_COLUMN)
            )
        )

    def read(
        self, *, before: int | None = None, matching: KeySet | None = None
    ) -> DataFrame:
        """Return the current rows.

        ``before`` excludes that batch and later ones, so a retried batch sees the same state as its
        first attempt. ``matching`` filters rows on a subset of the key columns.
        """
        return (
            self.entries(before=before, matching=matching)
            .filter(~col("is_deleted"))
            .drop("is_deleted")
        )

    def entries(
        self, *, before: int | None = None, matching: KeySet | None = None
    ) -> DataFrame:
        """Like ``read``, but include tombstones and the ``is_deleted`` column."""
        snapshot_id = self._last_snapshot(before)
        tier_dfs = [
            tier.read_batches(batch_ids)
            for tier, batch_ids in self._tiers(snapshot_id or 0, before)
        ]
        updates = reduce(DataFrame.unionByName, tier_dfs)
        if matching is not None:
            updates = matching.select(updates)
        if snapshot_id is None:
            return self._newest(updates)
        snapshot_df = self._snapshot(snapshot_id).read(matching)
        unchanged_df = join_null_safe(snapshot_df, updates, self._keys, "left_anti")
        if snapshot_id and self._version != BATCH_COLUMN:
            versioned_df = snapshot_df.filter(col(self._version).isNotNull())
            matched_df = join_null_safe(versioned_df, updates, self._keys, "left_semi")
            updates = updates.unionByName(matched_df, allowMissingColumns=True)
        return unchanged_df.unionByName(self._newest(updates))

    def _snapshot(self, before: int) -> SortedTable:
        """Return the snapshot covering all batches with ids below ``before``."""
        root = f"{self.root}/snapshots/before-{before}"
        if self._open_snapshot is None or self._open_snapshot.root != root:
            self._open_snapshot = SortedTable(
                self.spark, root, self._marked, self._keys
            )
        return self._open_snapshot

    def _last_snapshot(self, before: int | None = None) -> int | None:
        snapshot_ids = [
            int(name.rpartition("-")[2])
            for name in find(self.spark, self.root, "snapshots/before-*")
        ]
        eligible_ids = sorted(
            (i for i in snapshot_ids if before is None or i <= before), reverse=True
        )
        return next((i for i in eligible_ids if self._snapshot(i).is_written()), None)

    def _tiers(
        self, start_batch_id: int, before: int | None = None
    ) -> list[tuple[BatchTable, list[int]]]:
        """Return each tier, lowest first, with its batch ids from ``start_batch_id`` that no higher tier covers.

        A compacted batch takes the id of its last input batch, and the lower tier continues in a new directory.
        """
        tiers = []
        for level in reversed(range(TIERS)):
            tier = BatchTable(
                self.spark,
                f"{self.root}/updates-{level}/from-{start_batch_id}",
                self._marked,
            )
            batch_ids = [
                batch_id
                for batch_id in tier.batches()
                if before is None or batch_id < before
            ]
            tiers.insert(0, (tier, batch_ids))
            start_batch_id = max(
                (batch_id + 1 for batch_id in batch_ids), default=start_batch_id
            )
        return tiers

    def _newest(self, updates: DataFrame) -> DataFrame:
        value_columns = [name for name in self._marked.names if name not in self._keys]
        return (
            updates.groupBy(*self._keys)
            .agg(*values_at_max(self._version, value_columns))
            .select(*self._marked.names)
        )

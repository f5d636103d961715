"""Keyed merge-on-read tables for streaming upserts."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollcall.operators.joins import join_null_safe, semi_join
from rollcall.operators.ranking import last_per_key
from rollcall.stores.batch_table import INITIAL_LOAD_BATCH_ID, BatchTable
from rollcall.stores.scratch import materialize, release

_MERGED_IN = "merged_in_batch"
_DELETED = "is_deleted"
_BUCKET_COLUMNS = ["buckets", "bucket"]


class MergeTable:
    """A merge-on-read table with one row per key.

    A merge writes only the batch's rows, so its cost is independent of table size. Reads apply
    those changes to the latest snapshot, and every ``compact_every`` batches the result is
    compacted into a new snapshot. Snapshots are hash-partitioned on ``bucket_by`` (all keys by
    default) into buckets of about ``bucket_rows`` rows, so a lookup reads only matching buckets.
    Files are sorted by the first key to enable data skipping for filters on it.

    By default, the latest row for a key replaces older ones. Pass ``combine`` to aggregate a key's
    rows differently. It must be commutative and associative, and tables that use it do not
    support deletes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame] | None = None,
        compact_every: int = 24,
        bucket_by: Sequence[str] | None = None,
        bucket_rows: int = 500_000,
    ):
        change_schema = StructType.fromDDL(
            f"{schema}, {_MERGED_IN} bigint, {_DELETED} boolean"
        )
        self.columns = change_schema.names[:-2]
        self.keys = list(keys)
        self.compact_every = compact_every
        self.bucket_by = list(bucket_by or keys)
        self.bucket_rows = bucket_rows
        self._combine = combine or self._keep_newest
        self._changes = BatchTable(spark, f"{path}/changes", change_schema)
        snapshot_schema = f"{change_schema.toDDL()}, buckets int, bucket int"
        self._snapshots = BatchTable(spark, f"{path}/snapshots", snapshot_schema)

    def load(self, rows: DataFrame) -> None:
        """Write the initial snapshot before the stream starts. ``rows`` must be unique by key."""
        materialized_df = materialize(rows)
        self._write_snapshot(
            materialized_df, materialized_df.count(), INITIAL_LOAD_BATCH_ID
        )
        release(materialized_df)

    def merge(
        self, rows: DataFrame, batch_id: int, delete_if: Column | None = None
    ) -> None:
        """Upsert ``rows``, which must be unique by key."""
        if len(self._parts(batch_id)[1]) >= self.compact_every:
            self.compact(before=batch_id)
        self._changes.append(self._stamp(rows, batch_id, delete_if), batch_id)

    def replace(self, rows: DataFrame, scope_df: DataFrame, batch_id: int) -> None:
        """Upsert ``rows`` and delete any other rows that match ``scope_df``; see ``read``."""
        existing_df = self.read(before=batch_id, matching=scope_df)
        stale_df = join_null_safe(
            existing_df, rows.select(*self.keys), self.keys, "left_anti"
        )
        changes_df = rows.unionByName(
            stale_df.withColumn("gone", F.lit(True)), allowMissingColumns=True
        )
        self.merge(changes_df, batch_id, delete_if=F.col("gone").isNotNull())

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows upserted in a batch. They are read from storage, so reuse is cheap."""
        return (
            self._changes.read([batch_id])
            .filter(~F.col(_DELETED))
            .select(*self.columns)
        )

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the current table, or its state prior to batch ``before``.

        ``matching`` holds values for a subset of the key columns. Rows are filtered to those
        values before changes are merged.
        """
        snapshot_ids, change_ids = self._parts(before)
        df = self._read_snapshot(snapshot_ids, matching).unionByName(
            self._changes.read(change_ids)
        )
        if matching is not None and (snapshot_ids or change_ids):
            df = semi_join(df, matching)
        has_unique_keys = len(snapshot_ids) + len(change_ids) <= 1
        merged_df = (
            df.filter(~F.col(_DELETED)) if has_unique_keys else self._combine(df)
        )
        return merged_df.select(*self.columns)

    def is_new(self) -> bool:
        """Return whether the table has no snapshots or changes yet."""
        return not any(self._parts(None))

    def next_batch_id(self) -> int:
        """Return the last merged batch ID plus one."""
        return max(self._snapshots.next_batch_id(), self._changes.next_batch_id())

    def compact(self, before: int | None = None) -> None:
        """Compact pending changes into a new snapshot with one row per key."""
        snapshot_ids, change_ids = self._parts(before)
        if not change_ids:
            return
        unmerged_df = self._read_snapshot(snapshot_ids).unionByName(
            self._changes.read(change_ids)
        )
        self._write_snapshot(self.read(before), unmerged_df.count(), change_ids[-1])
        if snapshot_ids:
            # Retain the previous snapshot and its changes, since a reader may still be using them.
            self._snapshots.discard_own_batches(before=snapshot_ids[0])
            self._changes.discard_own_batches(before=snapshot_ids[0] + 1)

    def _write_snapshot(self, rows: DataFrame, max_rows: int, batch_id: int) -> None:
        num_buckets = max(1, math.ceil(max_rows / self.bucket_rows))
        bucketed_df = rows.withColumns(
            {"buckets": F.lit(num_buckets), "bucket": self._bucket(num_buckets)}
        )
        sorted_df = bucketed_df.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", self.keys[0]
        )
        self._snapshots.append(
            self._stamp(sorted_df, batch_id), batch_id, _BUCKET_COLUMNS
        )

    def _read_snapshot(
        self, snapshot_ids: list[int], matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the snapshot, pruning buckets by the keys in ``matching`` where possible."""
        folder, subdirs = self._snapshots.folder, [
            self._snapshots.batch_name(n) for n in snapshot_ids
        ]
        if (
            snapshot_ids
            and matching is not None
            and set(self.bucket_by) <= set(matching.columns)
        ):
            for layout_dir in folder.names(subdirs[0]):
                if layout_dir.startswith("buckets=") and layout_dir != "buckets=1":
                    bucket_expr = self._bucket(int(layout_dir.removeprefix("buckets=")))
                    buckets = matching.select(bucket_expr).distinct().collect()
                    bucket_dirs = (
                        f"{subdirs[0]}/{layout_dir}/bucket={n}" for (n,) in buckets
                    )
                    subdirs = list(filter(folder.has, bucket_dirs))
        return self._snapshots.read_subfolders(subdirs).drop(*_BUCKET_COLUMNS)

    def _bucket(self, num_buckets: int) -> Column:
        keys = [
            F.col(name).cast(self._changes.schema[name].dataType)
            for name in self.bucket_by
        ]
        return F.pmod(F.xxhash64(*keys), F.lit(num_buckets)).cast("int")

    def _parts(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the latest snapshot's ID, if any, and the IDs of later change batches."""
        snapshot_ids = self._snapshots.batch_ids(before)[-1:]
        change_ids = self._changes.batch_ids(before)
        return snapshot_ids, [
            n for n in change_ids if not snapshot_ids or n > snapshot_ids[0]
        ]

    def _keep_newest(self, rows: DataFrame) -> DataFrame:
        return last_per_key(rows, self.keys, [_MERGED_IN]).filter(~F.col(_DELETED))

    @staticmethod
    def _stamp(
        rows: DataFrame, batch_id: int, delete_if: Column | None = None
    ) -> DataFrame:
        is_deleted = F.lit(False) if delete_if is None else delete_if
        return rows.withColumns(
            {_MERGED_IN: F.lit(batch_id).cast("long"), _DELETED: is_deleted}
        )

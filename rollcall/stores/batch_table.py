"""Append-only, file-based tables partitioned by batch ID."""

import uuid
from collections.abc import Sequence
from typing import Protocol, runtime_checkable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollcall.stores.folders import Folder, stream_files
from rollcall.stores.scratch import consume

# Batch ID reserved for data written before a job's stream starts. Streams never use it.
INITIAL_LOAD_BATCH_ID = -1

_BATCH_DIR_PREFIX = "batch="


class BatchSink(Protocol):
    """A sink for a streaming query's micro-batches."""

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch. Repeated writes of the same batch must be idempotent."""


@runtime_checkable
class IdempotentStore(Protocol):
    """A store that detects replayed batches by batch ID."""

    def next_batch_id(self) -> int:
        """Return the highest stored batch ID plus one, or 0 if no stream has written a batch."""


class BatchStore(BatchSink, IdempotentStore, Protocol):
    """A readable sink that tracks batch IDs."""

    def read(self) -> DataFrame:
        """Read all stored batches."""


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognises as empty."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).limit(0)


class BatchTable:
    """A table with one subdirectory per batch.

    Each batch is written to a hidden staging directory and then renamed, so it becomes visible
    atomically. Committed batches are never overwritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.file_format = file_format
        self.folder = Folder(spark, path)
        self._written_here: set[int] = set()

    def append(
        self,
        df: DataFrame,
        batch_id: int,
        partition_by: str | Sequence[str] | None = None,
        **options: int | str,
    ) -> None:
        """Write the table's columns from ``df`` as one batch, unless the batch already exists."""
        if self.has(batch_id):
            consume(df)
            return
        staging_dir = f"_pending-{uuid.uuid4().hex}"
        df.select(*self.schema.names).write.save(
            f"{self.folder.path}/{staging_dir}",
            self.file_format,
            partitionBy=partition_by,
            **options,
        )
        self.folder.rename(staging_dir, self.batch_name(batch_id))
        self._written_here.add(batch_id)

    @staticmethod
    def batch_name(batch_id: int) -> str:
        """Return the name of a batch's subdirectory."""
        return f"{_BATCH_DIR_PREFIX}{batch_id}"

    def has(self, batch_id: int) -> bool:
        """Return whether the batch exists."""
        return self.folder.has(self.batch_name(batch_id))

    def is_empty(self) -> bool:
        """Return whether the table has no batches."""
        return not self.batch_ids()

    def batch_ids(self, before: int | None = None) -> list[int]:
        """Return the stored batch IDs in ascending order."""
        names = (
            name for name in self.folder.names() if name.startswith(_BATCH_DIR_PREFIX)
        )
        ids = (int(name.removeprefix(_BATCH_DIR_PREFIX)) for name in names)
        return sorted(
            batch_id for batch_id in ids if before is None or batch_id < before
        )

    def next_batch_id(self) -> int:
        """Return the highest stored batch ID plus one."""
        return max(self.batch_ids(), default=-1) + 1

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all currently stored batches by default."""
        selected_ids = self.batch_ids() if batch_ids is None else batch_ids
        return self.read_subfolders(
            [self.batch_name(batch_id) for batch_id in selected_ids]
        )

    def read_newest(self, before: int | None = None) -> DataFrame:
        """Read only the latest batch, for tables where each batch is a full snapshot."""
        return self.read(self.batch_ids(before)[-1:])

    def read_subfolders(self, names: Sequence[str]) -> DataFrame:
        """Read the given batch or partition subdirectories."""
        if not names:
            return empty_dataframe(self.spark, self.schema)
        paths = [f"{self.folder.path}/{name}" for name in names]
        df = self.spark.read.load(
            paths, self.file_format, self.schema, basePath=self.folder.path
        )
        return df.select(*self.schema.names)

    def stream(self, **options: int | str) -> DataFrame:
        """Stream the table as batches are appended to it."""
        self.folder.file_system.mkdirs(self.folder.locate(""))
        return stream_files(
            self.spark, self.folder.path, self.file_format, self.schema, **options
        )

    def discard_own_batches(self, before: int) -> None:
        """Delete batches with IDs below ``before``, but only those written by this instance."""
        superseded_ids = {
            batch_id for batch_id in self._written_here if batch_id < before
        }
        for batch_id in superseded_ids:
            self.folder.file_system.delete(
                self.folder.locate(self.batch_name(batch_id)), True
            )
        self._written_here -= superseded_ids

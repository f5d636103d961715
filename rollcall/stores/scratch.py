"""Intermediate results in the cluster's shared folder, where they survive lost executors."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from rollcall.session import is_local
from rollcall.stores.folders import Folder

_MATERIALIZED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rollcall-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``, grouped by application."""
    app_id = spark.sparkContext.applicationId
    return f"{_get_checkpoint_dir(spark)}/rollcall-{app_id}/{prefix}-{uuid.uuid4().hex}"


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None, **options: int | str
) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    rows.write.options(**options).parquet(path, partitionBy=partition_by)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.select(*rows.columns) if partition_by else stored_df


def materialize(rows: DataFrame, **options: int | str) -> DataFrame:
    """Write ``rows`` to a scratch table to compute them once and truncate their lineage.

    Unlike a checkpoint, a Parquet table gives the optimizer accurate size statistics and supports
    column pruning. Iterative jobs rely on both.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    materialized_df = write_table(rows, path, **options)
    _MATERIALIZED[materialized_df] = path
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. Ignore other DataFrames."""
    for df in dfs:
        if path := _MATERIALIZED.pop(df, None):
            folder = Folder(df.sparkSession, path)
            folder.file_system.delete(folder.locate(""), True)


def consume(rows: DataFrame) -> None:
    """Evaluate and discard all rows. A stream commits state only if its batch is fully consumed."""
    rows.write.format("noop").mode("append").save()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the context, without leaving files behind.

    The cache is populated eagerly, which also gives the optimizer accurate size statistics.
    Lineage is preserved, so partitions can be recomputed after executor loss.
    """
    rows.persist()
    try:
        consume(rows)
        yield rows
    finally:
        rows.unpersist()

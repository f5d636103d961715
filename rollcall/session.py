"""Default Spark configuration for the jobs. The library also accepts an existing session."""

import os
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Lifetime totals never expire, so streaming state is stored off-heap.
ROCKSDB_STATE_CONF = {
    _STATE_STORE_KEY: _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# On a local disk, the default checkpoint manager spawns several shell processes per file rename.
_LOCAL_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    )
}


def build_session(
    app_name: str = "rollcall",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session configured with ``DEFAULTS``, overridden by ``settings``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULTS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    add_package_to_worker_path(spark)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package to the local workers' ``PYTHONPATH``. On a cluster, use ``--py-files``."""
    if is_local(spark):
        env = spark.sparkContext.environment
        root_dir = str(Path(__file__).resolve().parents[1])
        paths = [*filter(None, env.get("PYTHONPATH", "").split(os.pathsep)), root_dir]
        env["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(paths))


@contextmanager
def unless_set(
    spark: SparkSession, settings: Mapping[str, int | str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply streaming defaults to unset config keys, for a query to copy at startup.

    The defaults are the RocksDB state store and one shuffle partition per core, since state is
    never repartitioned. A cluster may still be waiting for executors, so Spark's default partition
    count is the lower bound there.
    """
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark):
        settings = {_SHUFFLE_PARTITIONS_KEY: cores, **_LOCAL_CHECKPOINT_CONF}
    else:
        settings = {
            _SHUFFLE_PARTITIONS_KEY: max(
                cores, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
            )
        }
    with unless_set(spark, {**ROCKSDB_STATE_CONF, **settings}):
        yield


@contextmanager
def single_join_store(spark: SparkSession) -> Iterator[None]:
    """Configure a new stream-stream join to use one state store per partition instead of four.

    Only RocksDB supports this. A query with an existing checkpoint keeps its recorded state format.
    """
    uses_rocksdb = (
        spark.conf.get(_STATE_STORE_KEY, _ROCKSDB_PROVIDER) == _ROCKSDB_PROVIDER
    )
    settings = (
        {"spark.sql.streaming.join.stateFormatVersion": 3} if uses_rocksdb else {}
    )
    with unless_set(spark, settings):
        yield

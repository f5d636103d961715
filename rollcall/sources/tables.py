"""Batch and streaming readers for the five stored tables.

Each table is stored in the data directory as ``<name>.parquet``, either a file or a directory.
"""

import math
import re

from pyspark.sql import DataFrame, SparkSession

from rollcall import schema
from rollcall.stores.folders import Folder, stream_files
from rollcall.stores.scratch import new_scratch_path

TABLES = {
    "feed_lines": schema.FEED_LINE,
    "topic_records": schema.TOPIC_RECORD,
    "rsvp_messages": schema.STORED_MESSAGE,
    "rsvp_archive": schema.ARCHIVE,
    "count_log": schema.COUNT_LOG,
}

TRIGGER_BYTES_PER_CORE = 256 * 1024**2


def _table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    table_schema = TABLES[name]
    return (
        spark.read.schema(table_schema)
        .parquet(_table_path(data_dir, name))
        .select(*table_schema.names)
    )


def max_bytes_per_trigger(spark: SparkSession) -> int:
    """Return a file stream's byte limit per trigger, scaled by the number of cores."""
    return TRIGGER_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def trigger_limit_options(spark: SparkSession, max_files: int | None) -> dict[str, int]:
    """Return options limiting each trigger to ``max_files``, or else ``max_bytes_per_trigger``."""
    if max_files is not None:
        return {"maxFilesPerTrigger": max_files}
    return {"maxBytesPerTrigger": max_bytes_per_trigger(spark)}


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files: int | None = None
) -> DataFrame:
    """Stream a table directly from its files, oldest first."""
    return _stream(
        spark,
        _table_path(data_dir, name),
        name,
        **trigger_limit_options(spark, max_files),
    )


def stream_in_batches(
    spark: SparkSession, data_dir: str, name: str, portions: int = 3
) -> DataFrame:
    """Stream a table, lowering the byte limit per trigger to ``1 / portions`` of its size if needed.

    A micro-batch reads at least one file, so the table is first rewritten into smaller files if
    any file exceeds the limit.
    """
    path = _table_path(data_dir, name)
    total_bytes, max_file_bytes = _file_sizes(spark, path)
    num_batches = max(portions, math.ceil(total_bytes / max_bytes_per_trigger(spark)))
    if max_file_bytes * num_batches > total_bytes:
        df = read_table(spark, data_dir, name)
        path = new_scratch_path(spark, name)
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        ).parquet(path)
        total_bytes, _ = _file_sizes(spark, path)
    byte_limit = min(max(1, total_bytes // portions), max_bytes_per_trigger(spark))
    return _stream(spark, path, name, maxBytesPerTrigger=byte_limit)


def _stream(spark: SparkSession, path: str, name: str, **limit: int) -> DataFrame:
    if not Folder(spark, path).has(""):
        raise FileNotFoundError(path)
    # A file stream accepts a single file only if its path is a glob pattern.
    pattern = re.sub(r"([^/]+)/*$", r"{\1}", path)
    return stream_files(spark, pattern, "parquet", TABLES[name], **limit)


def _file_sizes(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the total and maximum file size in bytes under a path, without opening any files."""
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr(
        "zeroifnull(sum(length))", "zeroifnull(max(length))"
    ).first()

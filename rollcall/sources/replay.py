"""Replay stored rows as an ordered, rate-limited stream.

A file stream orders files by modification time, which cannot be set on object stores. The rows
are therefore sorted into numbered segments, which are passed to the query one at a time.
"""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.ordered import OrderedRows
from rollcall.stores.folders import stream_files
from rollcall.stores.scratch import new_scratch_path


def replay_in_order(
    df: DataFrame, order_by: Sequence[str], max_rows: int
) -> Iterator[DataFrame]:
    """Yield one stream per batch of up to ``max_rows`` rows, in ascending ``order_by`` order.

    Run a query to completion on each stream in sequence, using the same checkpoint. A stopped
    query can restart from the first stream, because its checkpoint skips processed segments.
    """
    if max_rows < 1:
        raise ValueError("max_rows must be at least 1")
    spark = df.sparkSession
    path = new_scratch_path(df.sparkSession, "replay")
    numbered_df = OrderedRows.by_columns(df, [], order_by).with_position().rows
    segmented_df = numbered_df.withColumn(
        "segment", F.expr(f"(position - 1) DIV {max_rows}")
    )
    segmented_df.drop("position").write.parquet(path, partitionBy="segment")
    for segment in range(math.ceil(df.count() / max_rows)):
        yield stream_files(spark, f"{path}/{{segment={segment}}}", "parquet", df.schema)


def replay_in_batches(
    df: DataFrame, order_by: Sequence[str], num_batches: int
) -> Iterator[DataFrame]:
    """Like ``replay_in_order``, but split into ``num_batches`` batches of roughly equal size.

    More batches are used if needed to stay within one million rows per core in each batch.
    """
    max_rows = 1_000_000 * df.sparkSession.sparkContext.defaultParallelism
    return replay_in_order(
        df, order_by, min(max(1, math.ceil(df.count() / num_batches)), max_rows)
    )

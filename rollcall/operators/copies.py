"""Deduplication for streams in which a single row may have many duplicates.

Spark's streaming ``dropDuplicates`` has no map-side aggregation, so it shuffles every duplicate of
a row to the same task. Here each task deduplicates its own input before the shuffle.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_within_batches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key in each Arrow batch, with its occurrence count in ``copies``.

    Requires no shuffle, and only the key columns leave the JVM.
    """

    def count_occurrences(batch: pa.Array) -> pa.Array:
        table = pa.Table.from_struct_array(batch)
        indexed = table.append_column("_row", [np.arange(len(table))])
        grouped = indexed.group_by(table.column_names, use_threads=False)
        key_stats = grouped.aggregate([("_row", "min"), ("_row", "count")])
        counts = np.zeros(len(table), np.int64)
        counts[key_stats["_row_min"]] = key_stats["_row_count"]
        return pa.array(counts)

    count_udf = F.arrow_udf(count_occurrences, "long").asNondeterministic()
    return df.withColumn("copies", count_udf(F.struct(*keys))).filter("copies > 0")


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit the first row per key. State never expires unless a key column has a watermark."""
    return (
        deduplicate_within_batches(stream, keys)
        .drop("copies")
        .dropDuplicates(list(keys))
    )

"""DataFrame utilities shared by the corpus operators.

A documents table has an integer ``doc_id`` and a ``text``. Operators identify and order its rows by
``DOCUMENT_KEY_COLUMNS``: the id and a checksum of the text. Rows with the same id but different
text are therefore distinct documents, rows with the same id and text are the same document and get
the same result, and rows with a null id sort last.
"""

import math
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from rollcall.llm.arrays import CHUNK_BYTES, iter_chunks
from rollcall.operators.components import connected_components
from rollcall.operators.joins import spread_join
from rollcall.session import unless_set
from rollcall.stores.scratch import materialize

DOCUMENT_KEY_COLUMNS = ["doc_id", "checksum"]

# Rows with a null id get a surrogate id from this range, just below the largest 64-bit ids.
_SURROGATE_ID_RANGE = range(2**63 - 2**41, 2**63 - 2**40)

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": "false",
}


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in shared scratch storage and clean up the shuffle files it produced."""
    with unless_set(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, **_PARQUET_WRITE_OPTIONS)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def compute_bucket_count(
    df: DataFrame, total_size: int | None, bucket_size: int
) -> int:
    """Return a bucket count high enough to respect ``bucket_size`` and populate most partitions."""
    return max(
        math.ceil((total_size or 0) / bucket_size), 2 * get_shuffle_partitions(df)
    )


def text_bytes(col_name: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(col_name).cast("binary"), F.lit(b"")).alias(col_name)


def sanitize_text(col_name: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so Python can decode it."""
    return F.coalesce(
        F.make_valid_utf8(F.col(col_name).cast("string")), F.lit("")
    ).alias(col_name)


def document_key() -> list[Column]:
    """Build the ``DOCUMENT_KEY_COLUMNS`` expressions for a documents table."""
    surrogate_id = _SURROGATE_ID_RANGE.start + F.pmod(
        F.xxhash64(text_bytes()), F.lit(len(_SURROGATE_ID_RANGE))
    )
    doc_id = F.coalesce(F.col("doc_id").cast("long"), surrogate_id)
    return [
        doc_id.alias("doc_id"),
        (F.crc32(text_bytes()) - 2**31).cast("int").alias("checksum"),
    ]


def restore_original_id(col_name: str) -> Column:
    """Convert surrogate ids from ``document_key`` back to null, leaving other ids unchanged."""
    return F.when(
        ~F.col(col_name).between(_SURROGATE_ID_RANGE[0], _SURROGATE_ID_RANGE[-1]),
        F.col(col_name),
    ).alias(col_name)


def unique_column_name() -> str:
    """Generate a column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def join_annotations(
    docs: DataFrame, annotations: DataFrame, output_col: str
) -> DataFrame:
    """Left join ``note`` as ``output_col``. ``annotations`` must be unique by document key."""
    join_keys = [unique_column_name() for _ in DOCUMENT_KEY_COLUMNS]
    conditions = [
        key_expr == F.col(key) for key_expr, key in zip(document_key(), join_keys)
    ]
    return docs.join(
        annotations.select(*DOCUMENT_KEY_COLUMNS, "note").toDF(*join_keys, output_col),
        conditions,
        "left",
    ).drop(*join_keys)


def with_computed_columns(
    df: DataFrame,
    inputs: Mapping[str, Column],
    compute: Callable[[pa.RecordBatch], Sequence],
    output_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add or replace the columns declared in ``output_ddl``. Only ``inputs`` are sent to Python.

    ``compute`` receives chunks sized by the first input and returns one array per output column.
    """
    schema = StructType.fromDDL(output_ddl)
    fields = list(to_arrow_type(schema))
    size_col = next(iter(inputs))

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        record_batches = map(pa.RecordBatch.from_struct_array, batches)
        for chunk in iter_chunks(record_batches, size_col, chunk_bytes):
            arrays = list(
                map(_to_arrow_array, compute(chunk), (field.type for field in fields))
            )
            yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF non-deterministic so that a filter on one output does not evaluate it twice.
    compute_udf = F.arrow_udf(compute_batches, schema).asNondeterministic()
    input_struct = F.struct(*(column.alias(name) for name, column in inputs.items()))
    result_col = unique_column_name()
    computed = df.withColumn(result_col, compute_udf(input_struct))
    return computed.withColumns(
        {name: F.col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in each node's connected component.

    Both inputs must be materialized. ``a`` and ``b`` in ``edges`` reference the unique ``node``
    column of ``nodes``.
    """
    if edges.isEmpty():
        return nodes.withColumn("component_id", F.col("first_id"))
    members = stage(
        connected_components(edges).join(nodes.select("node", "first_id"), "node")
    )
    min_ids = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    node_components = spread_join(members, min_ids, ["component"]).select(
        "node", "component_id"
    )
    labelled = nodes.join(node_components, "node", "left")
    return labelled.withColumn("component_id", F.coalesce("component_id", "first_id"))


def _to_arrow_array(values: Sequence, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)

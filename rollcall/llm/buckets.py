"""Utilities for shuffling large numbers of small records, such as one per n-gram of a corpus.

With one row per record, row overhead would exceed the payload size. Instead, each task groups its
records into buckets and emits one row per bucket, with each field packed as a binary array. The
bucket count scales with the record count, which bounds memory usage per task.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.arrays import (
    Strings,
    to_binary_array,
    lengths_to_offsets,
    find_runs,
    mix64,
    spans,
)
from rollcall.llm.frames import compute_bucket_count

Records = dict[str, np.ndarray]
Batches = Iterable[pa.RecordBatch]
Producer = Callable[[Batches], Iterable[Records]]

HASH_CELLS = 1 << 20
RECORDS_PER_BUCKET = 200_000
MAX_FAN_OUT = 30_000

_RECORDS_PER_BATCH = 300_000
_SLICES = 128


class RecordLayout:
    """A record schema that maps field names to NumPy types."""

    def __init__(self, **types: type):
        self.types = types
        self.schema = ", ".join(["bucket int", *(f"{name} binary" for name in types)])

    def pack(self, bucket_ids: np.ndarray, records: Records) -> dict[str, pa.Array]:
        """Pack records into Arrow columns with one row per bucket, preserving order within each."""
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))),
            stable=True,
        )
        starts, lengths = find_runs(bucket_ids[order])
        columns = {"bucket": pa.array(bucket_ids[order[starts]].astype(np.int32))}
        for name, dtype in self.types.items():
            values = records[name].astype(dtype, copy=False)
            columns[name] = to_binary_array(values[order], lengths_to_offsets(lengths))
        return columns

    def unpack(self, packed_rows: pa.Table | pa.RecordBatch) -> Records:
        """Unpack bucket rows into one NumPy array per field."""
        return {
            name: Strings.of(packed_rows[name]).data.view(dtype)
            for name, dtype in self.types.items()
        }

    def deal(self, df: DataFrame, producer: Producer, num_buckets: int) -> DataFrame:
        """Run ``producer`` on each partition and pack its records into buckets by hash of ``key``.

        With a very high bucket count, each packed row would hold a single record. Above
        ``MAX_FAN_OUT``, records are therefore routed in two stages, each with a fan-out of about
        the square root of ``num_buckets``.
        """

        def assign_buckets(batches: Batches) -> Iterator[Records]:
            return (
                r | {"address": mix64(r["key"]) % num_buckets}
                for r in producer(batches)
            )

        if num_buckets <= MAX_FAN_OUT:
            return self._send(df, assign_buckets, num_buckets)
        fan_out = math.isqrt(num_buckets)
        routing_layout = RecordLayout(**self.types, address=np.uint32)
        intermediate_df = routing_layout._send(
            df, assign_buckets, fan_out
        ).repartitionById(fan_out, "bucket")
        return self._send(
            intermediate_df,
            lambda batches: map(routing_layout.unpack, batches),
            num_buckets,
        )

    def deal_lists(
        self, df: DataFrame, producer: Producer, block_records: int
    ) -> DataFrame:
        """Bucket inverted lists for pairwise comparison, like ``deal`` but splitting skewed keys.

        A first pass estimates list sizes. Lists longer than ``block_records`` are split into
        blocks, and each block pair becomes a list with its own salted key. Any two records from
        the same list still share at least one key.
        """
        cell_counts = count_cells(
            df, lambda batches: (hash_to_cell(r["key"]) for r in producer(batches))
        )
        # In a large corpus, many normal-sized lists hash to the same cell. Subtract a baseline so
        # they are not mistaken for one oversized list.
        excess_counts = np.maximum(cell_counts - 2 * np.median(cell_counts), 1)
        block_counts_bc = df.sparkSession.sparkContext.broadcast(
            np.ceil(excess_counts / block_records).astype(np.uint32)
        )

        def produce_block_pairs(batches: Batches) -> Iterator[Records]:
            for records in producer(batches):
                yield from _replicate_across_blocks(
                    records, block_counts_bc.value[hash_to_cell(records["key"])]
                )

        return self.deal(
            df,
            produce_block_pairs,
            compute_bucket_count(df, cell_counts.sum(), RECORDS_PER_BUCKET),
        )

    def _send(self, df: DataFrame, producer: Producer, num_buckets: int) -> DataFrame:
        def pack_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
            for records in coalesce_batches(producer(batches)):
                yield pa.record_batch(
                    self.pack(records["address"] % num_buckets, records)
                )

        return df.mapInArrow(pack_partition, self.schema)


def select(records: Records, indexer: np.ndarray) -> Records:
    """Select rows from every field by index array or boolean mask."""
    return {name: values[indexer] for name, values in records.items()}


def hash_to_cell(hashes: np.ndarray) -> np.ndarray:
    """Map each hash to its cell in the ``count_cells`` histogram. Hashes must be well mixed."""
    return (hashes & (HASH_CELLS - 1)).astype(np.intp)


def count_cells(
    df: DataFrame, get_cell_ids: Callable[[Batches], Iterable[np.ndarray]]
) -> np.ndarray:
    """Build a histogram of the cell IDs that ``get_cell_ids`` yields across all partitions.

    Counts are aggregated on the executors. The result has ``HASH_CELLS`` entries (8 MB) regardless
    of input size.
    """

    def to_record_batches(slices: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        if slices:
            counts = [values.tobytes() for values in slices.values()]
            yield pa.record_batch({"slice": list(slices), "counts": counts})

    def count_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        histogram = np.zeros(HASH_CELLS, np.int64)
        for cell_ids in get_cell_ids(batches):
            np.add.at(histogram, cell_ids, 1)
        slices = enumerate(histogram.reshape(_SLICES, -1))
        return to_record_batches(
            {slice_id: counts for slice_id, counts in slices if counts.any()}
        )

    def merge_counts(batches: Batches) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(int)
        for batch in batches:
            for slice_id, counts in zip(batch["slice"].to_pylist(), batch["counts"]):
                totals[slice_id] += np.frombuffer(counts.as_buffer(), np.int64)
        return to_record_batches(totals)

    schema = "slice long, counts binary"
    totals_df = (
        df.mapInArrow(count_partition, schema)
        .repartition(F.col("slice"))
        .mapInArrow(merge_counts, schema)
    )
    histogram = np.zeros((_SLICES, HASH_CELLS // _SLICES), np.int64)
    for slice_id, counts in totals_df.collect():
        histogram[slice_id] = np.frombuffer(counts, np.int64)
    return histogram.ravel()


def coalesce_batches(batches: Iterable[Records]) -> Iterator[Records]:
    """Merge small batches into ones of at least ``_RECORDS_PER_BATCH`` records, except the last."""
    buffer, buffered_count = [], 0
    for records in batches:
        buffer.append(records)
        buffered_count += len(records["key"])
        if buffered_count >= _RECORDS_PER_BATCH:
            yield _concatenate(buffer)
            buffer, buffered_count = [], 0
    if buffered_count:
        yield _concatenate(buffer)


def _concatenate(batches: list[Records]) -> Records:
    return {
        name: np.concatenate([records[name] for records in batches])
        for name in batches[0]
    }


def _replicate_across_blocks(
    records: Records, block_counts: np.ndarray
) -> Iterator[Records]:
    """Replicate each record of a split list once per other block, salting its key by block pair.

    A record's own block is assigned by hashing its fields. Unsplit lists pass through unchanged.
    """
    split_indices = np.flatnonzero(block_counts > 1)
    yield select(records, block_counts == 1) if len(split_indices) else records
    batch_size = max(1, _RECORDS_PER_BATCH // int(block_counts.max(initial=1)))
    for start in range(0, len(split_indices), batch_size):
        indices = split_indices[start : start + batch_size]
        record_hashes = np.zeros(len(indices), np.uint64)
        for values in records.values():
            record_hashes = mix64(record_hashes + values[indices].astype(np.uint64))
        replica_counts = block_counts[indices].astype(np.int64) - 1
        block_ids = np.repeat(
            (record_hashes % block_counts[indices]).astype(np.int64), replica_counts
        )
        other_block_ids = spans(np.zeros_like(replica_counts), replica_counts)
        other_block_ids += other_block_ids >= block_ids
        replicas = select(records, np.repeat(indices, replica_counts))
        salts = mix64(
            np.minimum(block_ids, other_block_ids) << 32
            | np.maximum(block_ids, other_block_ids)
        )
        yield replicas | {"key": mix64(replicas["key"] ^ salts)}

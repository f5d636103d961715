"""Pack documents into fixed-length training sequences to reduce padding.

Best-fit decreasing bin packing runs on the length histogram, treating sequences with the same
layout as one group (Krell et al., "Efficient sequence packing without cross-contamination", 2021).
The plan size therefore depends on the sequence capacity rather than the corpus size. Each piece is
then assigned a slot by its rank among pieces of the same length.
"""

import bisect
import math
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.arrays import to_binary_array, iter_chunks, lengths_to_offsets, spans
from rollcall.llm.buckets import Batches
from rollcall.llm.byte_bpe import TextEncoder
from rollcall.llm.fragments import FRAGMENT_CHUNK_BYTES, read_tokenizer
from rollcall.llm.frames import get_shuffle_partitions, stage, sanitize_text


class SlotAllocation(NamedTuple):
    """Slots for the pieces of a given ``length`` with ranks in ``[first_rank, end_rank)``.

    Consecutive sequences from ``first_sequence`` each hold ``per_sequence`` pieces, starting at
    ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def tokenize_and_split(
    docs: DataFrame, tokenizer: str, capacity: int = 2_048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split only documents longer than ``capacity``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``token_ids`` (packed little-endian
    uint32). Only a document's first piece can be shorter than ``capacity``. A null or empty text
    yields just ``eos_id``. Every row is treated as a document, even if its id is null or duplicated.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(
        TextEncoder(read_tokenizer(tokenizer))
    )

    def tokenize_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, max_bytes=FRAGMENT_CHUNK_BYTES):
            ids, offsets = encoder.value.encode(chunk["text"])
            doc_lengths = np.diff(offsets).astype(np.int64) + 1
            piece_counts = -(-doc_lengths // capacity)
            doc_indices = np.repeat(np.arange(len(chunk)), piece_counts)
            piece_indices = spans(0 * piece_counts, piece_counts)
            ends = (
                doc_lengths[doc_indices]
                - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
            )
            lengths = np.minimum(ends, capacity)
            ids_with_eos = np.insert(ids, offsets[1:], eos_id).astype("<u4")
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "token_ids": to_binary_array(
                        ids_with_eos, lengths_to_offsets(lengths)
                    ),
                }
            )

    return docs.select(F.col("doc_id").cast("long"), sanitize_text()).mapInArrow(
        tokenize_batches,
        "doc_id long, piece int, start long, length long, token_ids binary",
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotAllocation]:
    """Build a best-fit decreasing packing plan from a ``histogram`` of piece counts by length.

    Each group is a range of sequences with the same remaining capacity. Groups are kept sorted by
    ascending remaining capacity.
    """
    if any(length is None or not 1 <= length <= capacity for length in histogram):
        raise ValueError(f"every length must be between 1 and {capacity}")
    groups: list[tuple[int, int, int]] = []
    plan, next_sequence = [], 0
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            best_fit_index = bisect.bisect_left(groups, (length,))
            if best_fit_index < len(groups):
                free_space, first_sequence, num_sequences = groups.pop(best_fit_index)
            else:
                num_sequences = math.ceil((count - rank) / (capacity // length))
                free_space = capacity
                first_sequence = next_sequence
                next_sequence = next_sequence + num_sequences
            per_sequence = min(free_space // length, count - rank)
            num_used = min(num_sequences, (count - rank) // per_sequence)
            plan.append(
                SlotAllocation(
                    length,
                    rank,
                    rank + num_used * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += num_used * per_sequence
            bisect.insort(
                groups, (free_space - per_sequence * length, first_sequence, num_used)
            )
            if num_used < num_sequences:
                bisect.insort(
                    groups,
                    (free_space, first_sequence + num_used, num_sequences - num_used),
                )
    return plan


def pack(pieces: DataFrame, capacity: int = 2_048) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence, based on its ``length``.

    Sequences are numbered from 0 and filled contiguously. Every row, including duplicates, gets its
    own slot. Existing ``sequence_id`` and ``offset`` columns are overwritten; all others are
    preserved. Raises ``ValueError`` if a length is null or outside ``[1, capacity]``.
    """
    row_struct = F.struct("*").alias("row")
    df = pieces.drop("sequence_id", "offset").select(
        F.col("length").cast("long"), row_struct
    )
    df = stage(df.withColumn("number", F.monotonically_increasing_id()))
    histogram = dict(df.groupBy("length").count().limit(capacity + 1).collect())
    plan = np.array(plan_slots(histogram, capacity), np.int64).reshape(
        -1, len(SlotAllocation._fields)
    )
    slots = df.sparkSession.createDataFrame(
        pa.table(list(plan.T), names=list(SlotAllocation._fields))
    )

    joined = _rank_within_length(df, histogram).join(F.broadcast(slots), "length")
    return joined.filter("rank >= first_rank AND rank < end_rank").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed ``tokenize_and_split`` rows into ``token_ids`` and ``pieces`` per sequence."""
    piece_struct = F.struct("offset", "length", "doc_id", "piece", "token_ids")
    sequences = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece_struct)).alias("all")
    )
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "all.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("token_ids"),
        F.transform("all", lambda piece: piece.dropFields("token_ids")).alias("pieces"),
    )


def _rank_within_length(df: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Assign zero-based ranks within each length, salting the window key to avoid partition skew.

    Frequent lengths get more salt groups. The total is at most the number of lengths plus 16 per
    shuffle partition, which bounds the size of the broadcast table of group offsets.
    """
    rows_per_group = max(
        1, sum(histogram.values()) // (16 * get_shuffle_partitions(df))
    )
    lengths = range(max(histogram, default=0) + 1)
    group_counts = [
        math.ceil(histogram.get(length, 1) / rows_per_group) for length in lengths
    ]
    num_groups = F.expr(f"array({', '.join(map(str, group_counts))})[int(length)]")
    salted = df.withColumn("group", F.pmod(F.xxhash64("number"), num_groups))

    base_rank = F.sum("count").over(
        Window.partitionBy("length").orderBy("group")
    ) - F.col("count")
    group_offsets = (
        salted.groupBy("length", "group")
        .count()
        .withColumn("base", base_rank)
        .drop("count")
    )
    rank_in_group = F.row_number().over(
        Window.partitionBy("length", "group").orderBy("number")
    )
    ranked = salted.withColumn("within", rank_in_group).join(
        F.broadcast(group_offsets), ["length", "group"]
    )
    return ranked.select(
        "row", "length", (F.col("base") + F.col("within") - 1).alias("rank")
    )

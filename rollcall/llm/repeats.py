"""Exact substring deduplication by merging per-shard Burrows-Wheeler transforms (BWTs).

A single BWT of the whole corpus would need one shuffle per refinement pass, so suffixes are first
partitioned in a way that co-locates identical windows:

1. Texts are split into segments by anchor. A segment with a unique anchor cannot contain a
   duplicate, so bytes are fetched only for the other segments. Identical segments are
   deduplicated, keeping the first occurrence.
2. Each anchor's distinct segments go to one bucket, split across several shards. A task sorts one
   shard's suffixes and emits only its BWT.
3. A bucket's BWTs are merged by interleave refinement. Rows whose longest common prefix (LCP) is at
   least the window size form an LCP interval, in which all but the earliest suffix are duplicates.

A skewed anchor with too many distinct segments for one bucket is split again, using whole windows
as anchors. Hashes are used only for partitioning; equality is always checked on the actual bytes.
"""

import hashlib
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm import bwt
from rollcall.llm.anchors import MAX_WINDOW, split_into_segments
from rollcall.llm.arrays import (
    Strings,
    changes,
    iter_chunks,
    find_runs,
    iter_substrings,
)
from rollcall.llm.buckets import (
    RECORDS_PER_BUCKET,
    Batches,
    RecordLayout,
    Records,
    coalesce_batches,
    select,
)
from rollcall.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    compute_bucket_count,
    document_key,
    stage,
    text_bytes,
    unique_column_name,
    with_computed_columns,
    join_annotations,
)
from rollcall.operators.joins import spread_join
from rollcall.operators.ranking import first_per_key
from rollcall.stores.scratch import release

_POSITION_COLUMNS = [*DOCUMENT_KEY_COLUMNS, "start"]
_POSITION_SCHEMA = "doc_id long, checksum int, start int"

_SEGMENT_LAYOUT = RecordLayout(
    anchor=np.int64,
    doc_id=np.int64,
    checksum=np.int32,
    start=np.int32,
    offset=np.int32,
    windows=np.uint16,
    periodic=np.bool_,
    surely_shared=np.bool_,
)

# Merging does random access within a bucket, so buckets are sized to fit the CPU cache.
_BUCKET_BYTES = 1 << 17
_SHARDS_PER_BUCKET = 4

# Of the events covering a window, the highest step takes precedence. Even steps mark a duplicate.
_SHARED = 0
_FIRST_COPY = 1
_LATER_SUFFIX = 2
_STEPS_PER_LEVEL = 4
_SPANS_TYPE = "array<struct<start: long, end: long>>"


def remove_repeats(
    docs: DataFrame, min_bytes: int = 100, anchor_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that has an earlier occurrence.

    An occurrence is earlier if it is in a document with a lower id, or starts at a lower offset in
    the same document. Matches may overlap, never span documents, and are evaluated on the input.

    Returns every row with its cleaned ``text``, ``n_bytes``, ``n_removed``, the maximal
    ``removed_spans`` as byte ranges, and ``kept_sha256`` of the remaining bytes. These replace
    columns of the same name. Partial characters at span boundaries are dropped from the cleaned
    text. A null text is treated as empty and stays null. See ``frames`` for duplicate or null ids.

    ``anchor_bytes`` limits the bytes one anchor can send to a task and does not affect the result.
    """
    if not 1 <= min_bytes <= MAX_WINDOW:
        raise ValueError(f"min_bytes must be between 1 and {MAX_WINDOW}")
    spans_col = unique_column_name()
    cleaned_df = with_computed_columns(
        join_annotations(
            docs, _find_repeated_spans(docs, min_bytes, anchor_bytes), spans_col
        ),
        {
            "text": F.col("text").cast("binary"),
            "spans": F.coalesce(spans_col, F.array()),
        },
        _remove_spans,
        f"text binary, n_bytes long, n_removed long, kept_sha256 string, removed_spans {_SPANS_TYPE}",
    )
    return cleaned_df.withColumn("text", F.col("text").cast("string")).drop(spans_col)


def _find_repeated_spans(docs: DataFrame, window: int, anchor_bytes: int) -> DataFrame:
    """Return the byte ranges to remove from each candidate document, in a ``note`` column."""
    fragments = docs.select(*document_key(), F.lit(0).alias("start"), text_bytes())
    total_bytes = fragments.agg(F.sum(F.length("text"))).first()[0]
    event_dfs, staged_dfs = [], []
    for level, ngram_size in enumerate([(window + 1) // 2, window]):
        shared_segments = stage(
            _find_shared_segments(fragments, total_bytes, window, ngram_size)
        )
        segments = stage(_extract_segment_bytes(fragments, shared_segments, window))
        distinct_segments = stage(
            first_per_key(segments, ["anchor", "periodic", "text"], _POSITION_COLUMNS)
        )
        release(segments)
        anchor_sizes = stage(_find_candidate_anchors(distinct_segments))
        is_skewed = (F.col("load") > anchor_bytes) & F.lit(ngram_size < window)
        bytes_by_skew = dict(anchor_sizes.groupBy(is_skewed).sum("load").collect())
        candidates = spread_join(distinct_segments, anchor_sizes, ["anchor"])
        num_buckets = compute_bucket_count(
            docs, bytes_by_skew.get(False), _BUCKET_BYTES
        )
        duplicate_windows = stage(
            _find_duplicate_windows(candidates.filter(~is_skewed), num_buckets, window)
        )
        runs_by_step = {
            _SHARED: shared_segments.withColumn(
                "start", F.col("start") + F.col("offset")
            ),
            _FIRST_COPY: distinct_segments.withColumn(
                "windows", F.length("text") - window + 1
            ),
            _LATER_SUFFIX: duplicate_windows,
        }
        event_dfs += [
            _to_sweep_events(runs, level * _STEPS_PER_LEVEL + step)
            for step, runs in runs_by_step.items()
        ]
        staged_dfs += [
            shared_segments,
            distinct_segments,
            anchor_sizes,
            duplicate_windows,
        ]
        fragments = candidates.filter(is_skewed).select(*_POSITION_COLUMNS, "text")
        total_bytes = bytes_by_skew.get(True)
        if not total_bytes:
            break
        staged_dfs.append(fragments := stage(fragments))

    by_document = reduce(DataFrame.union, event_dfs).groupBy(*DOCUMENT_KEY_COLUMNS)
    doc_events = by_document.agg(F.collect_set("mark").alias("note"))
    merge_windows = partial(_merge_repeated_windows, window=window)
    spans = stage(
        with_computed_columns(
            doc_events,
            {"marks": F.col("note")},
            merge_windows,
            f"note {_SPANS_TYPE}",
            1 << 16,
        )
    )
    release(*staged_dfs)
    return spans


def _to_sweep_events(window_runs: DataFrame, step: int) -> DataFrame:
    event_expr = (
        f"shiftleft(bigint(start), 32) | shiftleft(windows, 4) | {step} AS mark"
    )
    return window_runs.selectExpr(*DOCUMENT_KEY_COLUMNS, event_expr)


def _find_shared_segments(
    fragments: DataFrame, total_bytes: int | None, window: int, ngram_size: int
) -> DataFrame:
    """Return segments whose anchor occurs more than once, with their ``offset`` in the fragment.

    When an anchor repeats within a task, only one representative goes to the anchor's bucket. The
    other keys are salted so that a very frequent passage does not skew any bucket.
    """

    def segment_texts(batches: Batches) -> Iterator[Records]:
        for chunk in iter_chunks(batches):
            segments = split_into_segments(
                Strings.of(chunk["text"]), window, ngram_size
            )
            yield {
                name: chunk[name].to_numpy()[segments.owners]
                for name in _POSITION_COLUMNS
            } | {
                "key": segments.anchors,
                "offset": segments.starts,
                "windows": segments.windows,
                "periodic": segments.periodic,
            }

    def segment_and_salt(batches: Batches) -> Iterator[Records]:
        for records in coalesce_batches(segment_texts(batches)):
            records = select(records, np.argsort(records["key"], stable=True))
            anchors = records["key"]
            is_first = changes(records["key"])
            salted_keys = anchors + records["doc_id"].view(np.uint64)
            yield records | {
                "key": np.where(is_first, anchors, salted_keys),
                "anchor": anchors,
                "surely_shared": records["periodic"]
                | ~(is_first & np.roll(is_first, -1)),
            }

    def filter_shared_segments(bucket: pa.Table) -> pa.Table:
        records = _SEGMENT_LAYOUT.unpack(bucket)
        _, anchor_indices, anchor_counts = np.unique(
            records["anchor"], return_inverse=True, return_counts=True
        )
        shared_segments = select(
            records, records.pop("surely_shared") | (anchor_counts[anchor_indices] > 1)
        )
        return pa.table(
            shared_segments | {"windows": shared_segments["windows"].astype(np.int32)}
        )

    num_buckets = compute_bucket_count(
        fragments,
        2 * (total_bytes or 0) // (window - ngram_size + 2),
        RECORDS_PER_BUCKET,
    )
    # Sort so that a retried task deterministically picks the same representatives.
    packed_df = _SEGMENT_LAYOUT.deal(
        fragments.sortWithinPartitions(_POSITION_COLUMNS), segment_and_salt, num_buckets
    )
    return packed_df.groupBy("bucket").applyInArrow(
        filter_shared_segments,
        f"anchor long, {_POSITION_SCHEMA}, offset int, windows int, periodic boolean",
    )


def _extract_segment_bytes(
    fragments: DataFrame, shared_segments: DataFrame, window: int
) -> DataFrame:
    """Extract the bytes of each shared segment from its source fragment."""

    def extract_segments(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            data, offsets = Strings.of(chunk["text"])
            segments, row_indices = (
                chunk["cuts"].flatten(),
                chunk["cuts"].value_parent_indices().to_numpy(),
            )
            positions = {
                name: chunk[name].to_numpy()[row_indices] for name in _POSITION_COLUMNS
            }
            positions["start"] += segments.field("offset").to_numpy()
            starts = offsets[row_indices] + segments.field("offset").to_numpy()
            ends = starts + segments.field("windows").to_numpy() + window - 1
            texts = list(iter_substrings(data, starts, ends))
            anchor_columns = {
                name: segments.field(name) for name in ("anchor", "periodic")
            }
            yield pa.record_batch({**anchor_columns, **positions, "text": texts})

    segment_struct = F.struct("anchor", "periodic", "offset", "windows")
    segments_by_fragment = shared_segments.groupBy(*_POSITION_COLUMNS).agg(
        F.collect_set(segment_struct).alias("cuts")
    )
    return fragments.join(segments_by_fragment, _POSITION_COLUMNS).mapInArrow(
        extract_segments,
        f"anchor long, periodic boolean, {_POSITION_SCHEMA}, text binary",
    )


def _find_candidate_anchors(distinct_segments: DataFrame) -> DataFrame:
    """Return anchors that may still have duplicate windows, with their total bytes as ``load``."""
    can_repeat = (F.count("*") > 1) | F.bool_or("periodic")
    anchor_stats = distinct_segments.groupBy("anchor").agg(
        F.sum(F.length("text")).alias("load"), can_repeat.alias("can_repeat")
    )
    return anchor_stats.filter("can_repeat").select("anchor", "load")


def _find_duplicate_windows(
    segments: DataFrame, num_buckets: int, window: int
) -> DataFrame:
    """Return the windows in ``segments`` that also occur at an earlier position."""
    shards = segments.select(
        F.pmod(F.xxhash64("anchor"), F.lit(num_buckets)).alias("bucket"),
        F.pmod(F.xxhash64("text"), F.lit(_SHARDS_PER_BUCKET)).alias("shard"),
        F.struct(
            *DOCUMENT_KEY_COLUMNS, (F.col("start") + F.length("text")).alias("end")
        ).alias("place"),
        "text",
    )
    shard_bwts = shards.groupBy("bucket", "shard").applyInArrow(
        _build_shard_bwt,
        "bucket long, symbols binary, places array<struct<doc_id: long, checksum: int, end: int>>",
    )
    return shard_bwts.groupBy("bucket").applyInArrow(
        lambda bucket: _merge_shards(bucket, window), f"{_POSITION_SCHEMA}, windows int"
    )


def _build_shard_bwt(shard: pa.Table) -> pa.Table:
    symbols = bwt.transform(Strings.of(shard["text"]))
    positions = pa.ListArray.from_arrays(
        [0, len(shard)], shard["place"].combine_chunks()
    )
    position_type = pa.struct(
        [field.with_nullable(True) for field in shard["place"].type]
    )
    columns = {
        "symbols": [symbols.tobytes()],
        "places": positions.cast(pa.list_(position_type)),
    }
    return pa.table({"bucket": shard["bucket"][:1], **columns})


def _merge_shards(bucket: pa.Table, window: int) -> pa.Table:
    """Merge a bucket's BWTs and return all but the earliest suffix of each LCP interval."""
    shards = [
        np.frombuffer(symbols.as_py(), bwt.SYMBOL) for symbols in bucket["symbols"]
    ]
    merged_rows, lcp = bwt.merge(shards, window)
    matches_previous = lcp >= window
    is_repeated = matches_previous | np.roll(matches_previous, -1)
    interval_ids = np.cumsum(~matches_previous)[is_repeated]

    segment_indices, suffix_lengths = (
        values[merged_rows[is_repeated]] for values in bwt.locate(shards)
    )
    positions = bucket["places"].combine_chunks().flatten()
    doc_ids, checksums, ends = (
        field.to_numpy()[segment_indices] for field in positions.flatten()
    )
    starts = ends - suffix_lengths
    position_order = np.lexsort([starts, checksums, doc_ids])
    duplicates = np.delete(
        position_order, np.unique(interval_ids[position_order], return_index=True)[1]
    )

    run_starts, run_lengths = find_runs(
        doc_ids[duplicates],
        checksums[duplicates],
        starts[duplicates] - np.arange(len(duplicates)),
    )
    first_rows = duplicates[run_starts]
    columns = [
        doc_ids[first_rows],
        checksums[first_rows],
        *np.array([starts[first_rows], run_lengths], np.int32),
    ]
    return pa.table(columns, names=[*_POSITION_COLUMNS, "windows"])


def _merge_repeated_windows(chunk: pa.RecordBatch, window: int) -> list[pa.Array]:
    """Merge duplicate windows into byte ranges using a sweep line over each document's events."""
    events = chunk["marks"].flatten().to_numpy()
    starts = chunk["marks"].value_parent_indices().to_numpy() << 32 | events >> 32
    positions = np.concatenate([starts, starts + ((events & 0xFFFFFFFF) >> 4)])
    # Each step outweighs all lower steps combined, so the highest one determines the sum's sign.
    weights = (-2) ** (events & 0xF)
    order = np.argsort(positions)
    positions = positions[order]
    running_sums = np.cumsum(np.concatenate([weights, -weights])[order])
    duplicates = np.flatnonzero((running_sums[:-1] > 0) & (np.diff(positions) > 0))
    starts = positions[duplicates]
    ends = positions[duplicates + 1] + window - 1

    is_span_start = starts > np.append(-1, ends)[:-1]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    spans = pa.StructArray.from_arrays(
        [starts & 0xFFFFFFFF, ends & 0xFFFFFFFF], ["start", "end"]
    )
    return [
        pa.ListArray.from_arrays(
            np.searchsorted(starts >> 32, range(len(chunk) + 1)), spans
        )
    ]


def _remove_spans(chunk: pa.RecordBatch) -> list:
    results = []
    for text, spans in zip(chunk["text"].to_pylist(), chunk["spans"].to_pylist()):
        original = remaining = text or b""
        if spans:
            boundaries = [
                0,
                *(boundary for span in spans for boundary in span.values()),
                len(original),
            ]
            remaining = b"".join(
                original[start:end]
                for start, end in zip(boundaries[::2], boundaries[1::2])
            )
            text = remaining.decode(errors="ignore").encode()
        results.append(
            (
                text,
                len(original),
                len(original) - len(remaining),
                hashlib.sha256(remaining).hexdigest(),
            )
        )
    return [*zip(*results), chunk["spans"]]

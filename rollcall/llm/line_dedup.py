"""Remove near-duplicate lines using an exact set-similarity join.

Implements PPJoin (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate
detection", 2008). Each line is represented as a set of words sorted by ascending frequency.
Candidate pairs must share one of their first few words (prefix filter), have similar sizes (length
filter) and have enough words remaining from the first shared word (positional filter). A 128-bit
sketch gives a lower bound on their symmetric difference and prunes further. The remaining pairs
are verified against their full word sets.

A line needs only one earlier match, so large clusters of near-duplicates avoid an all-pairs join.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.arrays import (
    Strings,
    to_binary_array,
    changes,
    iter_chunks,
    lengths_to_offsets,
    find_runs,
    scan_ranges,
    mix64,
    spans,
)
from rollcall.llm.buckets import (
    Batches,
    RecordLayout,
    Records,
    hash_to_cell,
    count_cells,
    select,
)
from rollcall.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    stage,
    text_bytes,
    unique_column_name,
    with_computed_columns,
    join_annotations,
)
from rollcall.llm.words import Words
from rollcall.operators.joins import spread_join
from rollcall.operators.ranking import first_per_key
from rollcall.stores.scratch import release

_LINE_KEY_COLUMNS = [*DOCUMENT_KEY_COLUMNS, "line"]
_LINE_KEY_SCHEMA = "doc_id long, checksum int, line int"
_EARLIER_KEY_COLUMNS = [f"earlier_{name}" for name in _LINE_KEY_COLUMNS]

_POSTING_LAYOUT = RecordLayout(
    key=np.uint64,
    doc_id=np.int64,
    checksum=np.int32,
    line=np.int32,
    size=np.int32,
    left=np.int32,
    sketch_low=np.int64,
    sketch_high=np.int64,
)

_RARITY_BITS = 7
_FIRST_QUOTA, _QUOTA_GROWTH = 2, 32


def remove_similar_lines(
    docs: DataFrame, min_jaccard: float = 0.8, block_records: int = 20_000
) -> DataFrame:
    """Remove lines whose word-set Jaccard similarity to an earlier line is at least ``min_jaccard``.

    A line is earlier if it is in a document with a lower id or appears earlier in the same document,
    even if it is itself removed. Texts are split on line feeds; lines without words are always kept.

    Returns every row with the cleaned ``text``, the original line count in ``n_lines`` and the
    zero-based line numbers in ``removed_lines``, overwriting any columns with those names. A null
    text has no lines and stays null. See ``frames`` for the handling of duplicate or null ids.
    """
    if not 0 < min_jaccard <= 1:
        raise ValueError("min_jaccard must be above 0 and at most 1")
    threshold = Fraction(min_jaccard).limit_denominator(10_000)
    texts = docs.select(*document_key(), text_bytes())
    distinct_lines = stage(_deduplicate_by_word_set(texts, threshold))
    candidates = stage(
        _filter_candidate_postings(distinct_lines, threshold, block_records)
    )
    near_duplicates = _verify_candidate_lines(texts, candidates, threshold)

    labeled_lines = distinct_lines.select(
        *DOCUMENT_KEY_COLUMNS, F.col("line").alias("first")
    ).unionByName(
        near_duplicates.withColumnRenamed("line", "similar"), allowMissingColumns=True
    )
    lines_to_keep = F.array_except(F.collect_list("first"), F.collect_list("similar"))
    annotations = stage(
        labeled_lines.groupBy(*DOCUMENT_KEY_COLUMNS).agg(lines_to_keep.alias("note"))
    )
    release(distinct_lines, candidates)

    temp_column = unique_column_name()
    cleaned = with_computed_columns(
        join_annotations(docs, annotations, temp_column),
        {"text": F.col("text").cast("binary"), "kept": F.col(temp_column)},
        _filter_lines,
        "text binary, n_lines int, removed_lines array<int>",
    )
    return cleaned.withColumn("text", F.col("text").cast("string")).drop(temp_column)


def _split_lines(chunk: pa.RecordBatch) -> tuple[Strings, Records]:
    """Split a chunk of texts into lines, returned with their document keys and line numbers."""
    data, offsets = Strings.of(chunk["text"])
    line_offsets = np.sort(
        np.concatenate([offsets, np.flatnonzero(data == ord("\n")) + 1])
    )
    line_offsets = line_offsets[changes(line_offsets)]
    doc_indices = np.searchsorted(offsets, line_offsets[:-1], "right") - 1
    line_numbers = (
        np.arange(len(doc_indices))
        - np.searchsorted(line_offsets, offsets)[doc_indices]
    )
    doc_keys = {
        name: chunk[name].to_numpy()[doc_indices] for name in DOCUMENT_KEY_COLUMNS
    }
    return Strings(data, line_offsets), {
        **doc_keys,
        "line": line_numbers.astype(np.int32),
    }


def _deduplicate_by_word_set(texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the first line for each word set, with its size, sketch and rare-word ``prefix``.

    Word frequencies are estimated from hashed counts. Collisions can only overestimate a
    frequency, and the join is exact under any word ordering.
    """

    def iter_word_cells(batches: Batches) -> Iterator[np.ndarray]:
        return (
            hash_to_cell(Words.of(chunk["text"]).hashes())
            for chunk in iter_chunks(batches)
        )

    counts = count_cells(texts.select("text"), iter_word_cells)
    frequency_bins = np.minimum(3 * np.log2(1 + counts), 2**_RARITY_BITS - 1).astype(
        np.uint8
    )
    broadcast_bins = texts.sparkSession.sparkContext.broadcast(frequency_bins)

    def compute_signatures(batches: Batches) -> Iterator[pa.RecordBatch]:
        return (
            _compute_line_signatures(chunk, broadcast_bins.value, threshold)
            for chunk in iter_chunks(batches)
        )

    signature_schema = (
        "digest long, size int, sketch_low long, sketch_high long, prefix binary"
    )
    lines = texts.mapInArrow(
        compute_signatures, f"{signature_schema}, {_LINE_KEY_SCHEMA}"
    )
    return first_per_key(
        lines, lines.columns[: -len(_LINE_KEY_COLUMNS)], _LINE_KEY_COLUMNS
    ).drop("digest")


def _compute_line_signatures(
    chunk: pa.RecordBatch, frequency_bins: np.ndarray, threshold: Fraction
) -> pa.RecordBatch:
    """Compute the digest, size, sketch and prefix of each line's word set.

    Line index, frequency bin and hash are packed into one key, so a single sort covers all lines.
    """
    lines, line_keys = _split_lines(chunk)
    words = Words.of(lines)
    hashes = words.hashes()
    line_indices = words.owners()
    line_bits = len(lines.offsets).bit_length()
    rank = (
        frequency_bins[hash_to_cell(hashes)].astype(np.uint64) << 64 - _RARITY_BITS
        | hashes >> _RARITY_BITS
    )
    hashes = hashes[
        np.argsort(line_indices.astype(np.uint64) << 64 - line_bits | rank >> line_bits)
    ]
    distinct_mask = changes(line_indices, hashes)
    hashes = hashes[distinct_mask]
    line_indices = line_indices[distinct_mask]

    starts, sizes = find_runs(line_indices)
    sketch_hashes = mix64(hashes)
    bits = np.uint64(1) << (sketch_hashes & 63)
    in_high_half = sketch_hashes >> 63
    prefix_lengths = sizes - _ceil_multiply(sizes, threshold) + 1
    signatures = {
        "digest": np.add.reduceat(hashes, starts).view(np.int64),
        "size": sizes.astype(np.int32),
        "sketch_low": np.bitwise_xor.reduceat(bits * (1 - in_high_half), starts).view(
            np.int64
        ),
        "sketch_high": np.bitwise_xor.reduceat(bits * in_high_half, starts).view(
            np.int64
        ),
        "prefix": to_binary_array(
            hashes[spans(starts, prefix_lengths)], lengths_to_offsets(prefix_lengths)
        ),
    }
    return pa.record_batch({**signatures, **select(line_keys, line_indices[starts])})


def _ceil_multiply(values: np.ndarray, factor: Fraction) -> np.ndarray:
    return -(-values * factor.numerator // factor.denominator)


def _build_postings(batches: Batches) -> Iterator[Records]:
    """Emit one posting per prefix word. ``left`` counts that word and those sorted after it."""
    for batch in batches:
        data, offsets = Strings.of(batch["prefix"])
        prefix_lengths = np.diff(offsets) // 8
        column_names = [*_LINE_KEY_COLUMNS, "size", "sketch_low", "sketch_high"]
        records = {
            name: np.repeat(batch[name].to_numpy(), prefix_lengths)
            for name in column_names
        }
        remaining_words = records["size"] - spans(
            np.zeros_like(prefix_lengths), prefix_lengths
        )
        yield {**records, "key": data.view(np.uint64), "left": remaining_words}


class _InvertedIndex:
    """The posting lists for one bucket, each sorted by word-set size."""

    def __init__(self, postings: Records, threshold: Fraction):
        list_keys = np.unique(postings["key"], return_inverse=True)[1] << 32
        sort_indices = np.argsort(list_keys | postings["size"])
        self.postings = select(postings, sort_indices)
        self.threshold = threshold
        list_keys = list_keys[sort_indices]
        self.size, self.left = (
            self.postings[name].astype(np.int64) for name in ("size", "left")
        )
        self.share = threshold / (1 + threshold)
        max_size = (
            self.left * self.share.denominator // self.share.numerator - self.size
        )
        self.first = np.searchsorted(
            list_keys | self.size, list_keys | _ceil_multiply(self.size, threshold)
        )
        self.end = np.searchsorted(
            list_keys | self.size, list_keys | max_size.clip(0, 2**31), "right"
        )

    def candidates(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield pairs that pass the length, positional and sketch filters. See ``scan_ranges``."""
        low, high = (
            self.postings[name].view(np.uint64)
            for name in ("sketch_low", "sketch_high")
        )
        for probe_rows, candidate_rows in scan_ranges(self.first, self.end):
            total_size = self.size[probe_rows] + self.size[candidate_rows]
            min_overlap = _ceil_multiply(total_size, self.share)
            hamming_distance = np.bitwise_count(low[probe_rows] ^ low[candidate_rows])
            hamming_distance += np.bitwise_count(
                high[probe_rows] ^ high[candidate_rows]
            )
            is_candidate = (self.left[candidate_rows] >= min_overlap) & (
                hamming_distance <= total_size - 2 * min_overlap
            )
            is_candidate &= probe_rows != candidate_rows
            yield probe_rows[is_candidate], candidate_rows[is_candidate]


def _filter_candidate_postings(
    lines: DataFrame, threshold: Fraction, block_records: int
) -> DataFrame:
    """Return postings with at least one candidate match. Only this small subset needs verification."""

    def filter_bucket(bucket: pa.Table) -> pa.Table:
        index = _InvertedIndex(_POSTING_LAYOUT.unpack(bucket), threshold)
        has_candidate = np.zeros(len(index.size), bool)
        for probe_rows, _ in index.candidates():
            has_candidate[probe_rows], index.end[probe_rows] = True, 0
        candidates = select(index.postings, has_candidate)
        candidates["key"] = candidates["key"].view(np.int64)
        return pa.table(
            {
                "bucket": pa.repeat(bucket["bucket"][0], int(has_candidate.sum())),
                **candidates,
            }
        )

    return (
        _POSTING_LAYOUT.deal_lists(lines, _build_postings, block_records)
        .groupBy("bucket")
        .applyInArrow(
            filter_bucket,
            f"bucket int, key long, {_LINE_KEY_SCHEMA}, size int, left int, "
            "sketch_low long, sketch_high long",
        )
    )


def _verify_candidate_lines(
    texts: DataFrame, candidates: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the candidate lines whose Jaccard similarity to an earlier line meets ``threshold``.

    The first pass checks only a few candidates per posting. Unmatched lines with unchecked
    candidates are retried with a much higher limit until none remain.
    """
    words = stage(_get_word_hashes(texts, candidates))
    earlier_words = words.toDF(*_EARLIER_KEY_COLUMNS, "earlier_words")
    intersection_size = F.size(F.array_intersect("words", "earlier_words")).cast("long")
    union_size = F.size("words") + F.size("earlier_words") - intersection_size
    is_similar = (
        intersection_size * threshold.denominator >= union_size * threshold.numerator
    )

    postings = candidates.withColumn("open", F.lit(True))
    max_candidates = _FIRST_QUOTA
    matches = None
    while True:
        pairs = stage(_generate_candidate_pairs(postings, threshold, max_candidates))
        pairs_by_line = (
            spread_join(pairs, earlier_words, _EARLIER_KEY_COLUMNS)
            .join(words, _LINE_KEY_COLUMNS)
            .groupBy(*_LINE_KEY_COLUMNS)
        )
        match_status = stage(
            pairs_by_line.agg(
                F.bool_or(is_similar).alias("matched"), F.bool_or("more").alias("open")
            )
        )
        release(pairs)
        new_matches = match_status.filter("matched").select(*_LINE_KEY_COLUMNS)
        matches = new_matches if matches is None else matches.union(new_matches)
        pending = match_status.filter("open AND NOT matched").drop("matched")
        if pending.isEmpty():
            release(words)
            return matches
        postings = candidates.join(pending, _LINE_KEY_COLUMNS, "left")
        max_candidates = max_candidates * _QUOTA_GROWTH


def _generate_candidate_pairs(
    postings: DataFrame, threshold: Fraction, max_candidates: int
) -> DataFrame:
    """Pair each ``open`` posting with up to ``max_candidates`` earlier lines; ``more`` flags truncation."""
    pairs = postings.groupBy("bucket").applyInArrow(
        lambda bucket: _select_bucket_candidates(bucket, threshold, max_candidates),
        f"{_LINE_KEY_SCHEMA}, earlier_doc_id long, earlier_checksum int, earlier_line int, more boolean",
    )
    return pairs.groupBy(*_LINE_KEY_COLUMNS, *_EARLIER_KEY_COLUMNS).agg(
        F.bool_or("more").alias("more")
    )


def _select_bucket_candidates(
    bucket: pa.Table, threshold: Fraction, max_candidates: int
) -> pa.Table:
    postings = {name: bucket[name].to_numpy() for name in _POSTING_LAYOUT.types}
    index = _InvertedIndex(
        {**postings, "open": bucket["open"].fill_null(False).to_numpy()}, threshold
    )
    line_keys = [index.postings[name] for name in _LINE_KEY_COLUMNS]
    line_rank = np.argsort(np.lexsort(line_keys[::-1]))
    index.end[~index.postings["open"]] = 0
    candidate_counts = np.zeros(len(bucket), np.int64)
    selected_pairs = [np.zeros((2, 0), np.int64)]
    for probe_rows, candidate_rows in index.candidates():
        pairs = np.stack([probe_rows, candidate_rows])[
            :, line_rank[candidate_rows] < line_rank[probe_rows]
        ]
        starts, counts = find_runs(pairs[0])
        paired_rows = pairs[0, starts]
        selected_pairs.append(
            pairs[:, spans(candidate_counts[paired_rows], counts) < max_candidates]
        )
        candidate_counts[paired_rows] += counts
        index.end[paired_rows[candidate_counts[paired_rows] > max_candidates]] = 0
    probe_rows, candidate_rows = np.hstack(selected_pairs)
    columns = [
        key_column[side]
        for side in (probe_rows, candidate_rows)
        for key_column in line_keys
    ]
    return pa.table(
        [*columns, candidate_counts[probe_rows] > max_candidates],
        names=[*_LINE_KEY_COLUMNS, *_EARLIER_KEY_COLUMNS, "more"],
    )


def _get_word_hashes(texts: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the distinct word hashes for each of the given lines."""

    def extract_word_sets(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            doc_indices, line_numbers = (
                chunk["wanted"].value_parent_indices(),
                chunk["wanted"].flatten(),
            )
            doc_lines = [text.split(b"\n") for text in chunk["text"].to_pylist()]
            selected_lines = [
                doc_lines[row][line]
                for row, line in zip(doc_indices.tolist(), line_numbers.tolist())
            ]
            words = Words.of(pa.array(selected_lines))
            hashes = words.hashes().view(np.int64)
            line_indices = words.owners()
            hashes = hashes[np.lexsort([hashes, line_indices])]
            distinct_mask = changes(line_indices, hashes)
            offsets = lengths_to_offsets(distinct_mask)[words.offsets].astype(np.int32)
            word_sets = pa.ListArray.from_arrays(offsets, hashes[distinct_mask])
            doc_keys = {
                name: chunk[name].take(doc_indices) for name in DOCUMENT_KEY_COLUMNS
            }
            yield pa.record_batch(
                {**doc_keys, "line": line_numbers, "words": word_sets}
            )

    requested_lines = lines.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        F.collect_set("line").alias("wanted")
    )
    return texts.join(requested_lines, DOCUMENT_KEY_COLUMNS).mapInArrow(
        extract_word_sets, f"{_LINE_KEY_SCHEMA}, words array<long>"
    )


def _filter_lines(chunk: pa.RecordBatch) -> list:
    results = []
    for text, line_numbers in zip(chunk["text"].to_pylist(), chunk["kept"].to_pylist()):
        lines, lines_to_keep = [] if text is None else text.split(b"\n"), set(
            line_numbers or ()
        )
        keep_mask = [
            line_number in lines_to_keep or not line.strip()
            for line_number, line in enumerate(lines)
        ]
        removed_lines = [
            line_number for line_number, keep in enumerate(keep_mask) if not keep
        ]
        if removed_lines:
            text = b"\n".join(line for line, keep in zip(lines, keep_mask) if keep)
        results.append((text, len(lines), removed_lines))
    return list(zip(*results))

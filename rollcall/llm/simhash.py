"""Near-duplicate document detection using SimHash fingerprints and Golay-code LSH keys.

Each fingerprint is split into three segments. By the pigeonhole principle, fingerprints within
Hamming distance 4 have either one identical segment or two segments that differ by one bit each.
The first case uses the segment as the key. For the second, both segments are decoded to nearby
codewords, and each segment's primary codeword is paired with every codeword near the other. Two
such fingerprints share at least one of these 24-bit keys.
"""

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm import golay
from rollcall.llm.arrays import (
    UnionFind,
    lengths_to_offsets,
    find_runs,
    scan_ranges,
    mix64,
    spans,
    iter_substrings,
)
from rollcall.llm.buckets import Batches, RecordLayout, Records
from rollcall.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    restore_original_id,
    assign_component_ids,
    stage,
    text_bytes,
    with_computed_columns,
)
from rollcall.llm.words import Words, is_space
from rollcall.operators.joins import spread_join

MAX_DISTANCE = 4

_HASH_SEED = 42
_SEGMENTS = [(0, 22), (22, 21), (43, 21)]
_POSTING_LAYOUT = RecordLayout(key=np.uint64, fingerprint=np.int64)
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def fingerprint(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add a ``fingerprint`` column holding each text's 64-bit SimHash as a long.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles,
    including duplicates. A text with fewer than ``shingle_words`` words forms a single shingle.
    A null text, or one with no words, has fingerprint 0.
    """
    compute = partial(_compute_fingerprints, shingle_words=shingle_words)
    return with_computed_columns(
        docs, {"text": text_bytes()}, compute, "fingerprint long"
    )


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the lowest id in the connected component. Texts with no words are linked
    like any others. A row with a null id is also linked, but does not supply the component id.
    Other columns of ``docs`` are ignored.
    """
    fingerprints = _stage_fingerprints(docs, shingle_words)
    components = _cluster_fingerprints(fingerprints, max_distance).selectExpr(
        "fingerprint", "first.doc_id AS component_id"
    )
    clustered_df = spread_join(fingerprints, components, ["fingerprint"])
    return clustered_df.select(
        restore_original_id("doc_id"),
        "fingerprint",
        restore_original_id("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster: its first document, with all columns."""
    components = _cluster_fingerprints(
        _stage_fingerprints(docs, shingle_words), max_distance
    )
    keyed_df = docs.select(*document_key(), F.struct("*").alias("row"))
    canonical_df = keyed_df.join(
        components.select("first.*").distinct(), DOCUMENT_KEY_COLUMNS, "left_semi"
    )
    return canonical_df.dropDuplicates(DOCUMENT_KEY_COLUMNS).select("row.*")


def link_similar_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_records: int = 4_000,
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect distinct ``fingerprint`` values into clusters.

    Each task verifies the pairs that share a key and emits only a spanning forest of the matches.
    This gives the same connected components as linking every pair within ``max_distance``.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")

    def build_spanning_forest(bucket: pa.Table) -> pa.Table:
        records = _POSTING_LAYOUT.unpack(bucket)
        nodes, node_indices = np.unique(records["fingerprint"], return_inverse=True)
        union_find = UnionFind(len(nodes))
        bits = records["fingerprint"].view(np.uint64)
        for left, right in _generate_candidate_pairs(
            records["key"], bits, max_distance
        ):
            is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
            union_find.link(node_indices[left[is_match]], node_indices[right[is_match]])
        is_non_root = union_find.roots != np.arange(len(nodes))
        return pa.table(
            {"a": nodes[union_find.roots[is_non_root]], "b": nodes[is_non_root]}
        )

    posting_lists = _POSTING_LAYOUT.deal_lists(
        fingerprints.select("fingerprint"), _build_postings, block_records
    )
    return (
        posting_lists.groupBy("bucket")
        .applyInArrow(build_spanning_forest, "a long, b long")
        .distinct()
    )


def compute_lsh_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the LSH keys (at most 36 per fingerprint) and the source row index of each key."""
    segments = [
        fingerprints >> shift & (1 << num_bits) - 1 for shift, num_bits in _SEGMENTS
    ]
    tables = [segment[:, None] for segment in segments]
    for left, right in itertools.combinations(map(golay.nearby_codewords, segments), 2):
        left = left << golay.INDEX_BITS
        tables.append(np.hstack([left[:, :1] | right, left[:, 1:] | right[:, :1]]))
    keys = np.sort(
        np.hstack(
            [table_keys << 3 | table_id for table_id, table_keys in enumerate(tables)]
        )
    )
    rows, columns = np.nonzero(np.diff(keys, prepend=-1))
    return keys[rows, columns], rows


def _generate_candidate_pairs(
    keys: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate pairs of row indices that share a key.

    Posting lists grow with the corpus, so they are subdivided using ``max_distance + 1``
    interleaved bit masks. Any pair within ``max_distance`` is identical under at least one mask.
    """
    for first_bit in range(max_distance + 1):
        bit_mask = sum(1 << bit for bit in range(first_bit, 64, max_distance + 1))
        subkeys = keys + mix64(fingerprints & bit_mask)
        order = np.argsort(subkeys)
        starts, sizes = find_runs(subkeys[order])
        for left, right in scan_ranges(np.repeat(starts, sizes), np.arange(len(keys))):
            yield order[left], order[right]


def _stage_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    return stage(
        fingerprint(docs.select(*document_key(), "text"), shingle_words).drop("text")
    )


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct ``fingerprint`` to the ``first`` document in its connected component."""
    by_fingerprint = fingerprints.groupBy(F.col("fingerprint").alias("node"))
    nodes = stage(
        by_fingerprint.agg(F.min(F.struct(*DOCUMENT_KEY_COLUMNS)).alias("first_id"))
    )
    edges = stage(
        link_similar_fingerprints(
            nodes.withColumnRenamed("node", "fingerprint"), max_distance
        )
    )
    return assign_component_ids(nodes, edges).selectExpr(
        "node AS fingerprint", "component_id AS first"
    )


def _build_postings(batches: Batches) -> Iterator[Records]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        keys, row_indices = compute_lsh_keys(fingerprints)
        yield {"key": mix64(keys), "fingerprint": fingerprints[row_indices]}


def _compute_fingerprints(
    chunk: pa.RecordBatch, shingle_words: int
) -> list[np.ndarray]:
    words = Words.of(chunk["text"])
    word_counts = np.diff(words.offsets)
    shingle_counts = np.where(
        word_counts < shingle_words, word_counts > 0, word_counts - shingle_words + 1
    )
    shingle_starts = spans(words.offsets[:-1], shingle_counts)
    shingle_ends = shingle_starts + np.repeat(
        np.minimum(word_counts, shingle_words), shingle_counts
    )

    word_lengths = words.ends - words.starts
    normalized = np.insert(
        words.data[~is_space(words.data)], np.cumsum(word_lengths), ord(" ")
    )
    byte_offsets = lengths_to_offsets(word_lengths + 1)
    shingles = iter_substrings(
        normalized, byte_offsets[shingle_starts], byte_offsets[shingle_ends] - 1
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_HASH_SEED)), "<u8"
    )

    bin_offsets = np.repeat(np.arange(len(chunk)) * 256, shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(chunk)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return [np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()]

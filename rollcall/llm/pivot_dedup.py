"""Near-duplicate detection for embeddings using a pivot-permutation index.

Similar vectors have similar nearest pivots. Each vector's signature is its nearest pivots ordered
by distance, and it is added to the posting lists of the first few (Tellez, Chavez and Navarro,
"Succinct nearest neighbor search", 2011). Two vectors in a posting list are a candidate pair if
they share enough pivots, and candidates are verified by cosine similarity. Each task counts its
links and reduces them to a spanning forest locally.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.arrays import UnionFind, find_runs
from rollcall.llm.frames import (
    compute_bucket_count,
    assign_component_ids,
    stage,
    with_computed_columns,
)
from rollcall.llm.vectors import to_matrix, is_finite, normalize_rows
from rollcall.operators.joins import spread_join
from rollcall.stores.scratch import release

_VALUES_PER_BATCH = 1 << 21
_SAMPLE_VALUES = 1 << 23


@dataclass(frozen=True)
class PivotIndex:
    """Configuration for the pivot-permutation index.

    A vector's signature holds its ``depth`` nearest pivots, and it is indexed under the first
    ``posted``. Candidate pairs share at least ``min_shared`` pivots. Pivots come from a hash-based
    sample of ``8 * sqrt(n)`` of the ``n`` distinct vectors, capped at ``max_pivots``. Long posting
    lists are split into blocks of about ``block_rows`` rows.
    """

    depth: int = 16
    posted: int = 6
    min_shared: int = 5
    max_pivots: int = 32_768
    block_rows: int = 512


def find_near_duplicate_vectors(
    vectors: DataFrame, min_cosine: float = 0.98, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Link rows with the same ``label`` and an ``embedding`` cosine similarity >= ``min_cosine``.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of linked rows),
    ``component_id`` (the lowest id in its connected component) and ``kept`` (whether the row has
    that id). The index may produce false negatives but never false positives. A row has no links
    if its id or label is null, or its vector is null, zero or not finite. Vectors of different
    dimensions are never linked. Rows with duplicate ids are treated as separate vectors. Other
    columns are ignored.
    """
    if not 0 < min_cosine < 1:
        raise ValueError("min_cosine must lie between 0 and 1")
    input_df = vectors.select("vec_id", "label", "embedding")
    is_valid = is_finite("embedding") & F.exists("embedding", lambda x: x != 0)
    is_valid &= F.isnotnull("vec_id") & F.isnotnull("label")
    by_vector = input_df.filter(is_valid).groupBy("label", "embedding")
    nodes = by_vector.agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    nodes = stage(nodes.withColumn("node", F.monotonically_increasing_id()))

    links = _find_links(nodes, min_cosine, index)
    edges = stage(
        links.filter("node != root").selectExpr("root AS a", "node AS b").distinct()
    )
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    components = assign_component_ids(nodes, edges).join(link_counts, "node", "left")
    clustered_df = spread_join(
        input_df.filter(is_valid), components, ["label", "embedding"]
    ).selectExpr("vec_id", "nvl(links, 0) + copies - 1 AS n_links", "component_id")
    invalid_df = input_df.filter(~is_valid).selectExpr("vec_id", "0L", "vec_id")
    return clustered_df.union(invalid_df).withColumn(
        "kept", F.expr("vec_id <=> component_id")
    )


def choose_pivots(sample: np.ndarray, min_cosine: float) -> np.ndarray:
    """Greedily select unit vectors separated by 3x the threshold angle, capped at 60 degrees.

    Pivots within one near-duplicate cluster would be ranked by noise, causing missed links.
    """
    max_pivot_cosine = math.cos(min(3 * math.acos(min_cosine), math.pi / 3))
    is_selected = np.ones(len(sample), bool)
    batch_size = max(1, _VALUES_PER_BATCH // max(len(sample), 1))
    for start in range(0, len(sample), batch_size):
        too_close = np.tril(
            sample[start : start + batch_size] @ sample.T > max_pivot_cosine, start - 1
        )
        for row in np.flatnonzero(too_close.any(axis=1)):
            is_selected[start + row] = not (too_close[row] & is_selected).any()
    return sample[is_selected]


def _with_nearest_pivots(nodes: DataFrame, pivots: np.ndarray, depth: int) -> DataFrame:
    """Add a ``nearest`` column with each vector's ``depth`` nearest pivots, ordered by distance."""
    broadcast_pivots = nodes.sparkSession.sparkContext.broadcast(
        pivots.astype(np.float32)
    )

    def find_nearest_pivots(chunk: pa.RecordBatch) -> list[pa.Array]:
        unit_vectors = normalize_rows(
            to_matrix(chunk["embedding"], broadcast_pivots.value.shape[1])
        )
        distances = -unit_vectors.astype(np.float32) @ broadcast_pivots.value.T
        top_k = np.argpartition(distances, depth - 1, axis=1)[:, :depth]
        order = np.argsort(np.take_along_axis(distances, top_k, 1), axis=1)
        signatures = np.take_along_axis(top_k, order, 1).astype(np.int32)
        return [
            pa.ListArray.from_arrays(
                np.arange(len(chunk) + 1) * depth, signatures.ravel()
            )
        ]

    values_per_chunk = max(
        1, _VALUES_PER_BATCH * pivots.shape[1] // max(*pivots.shape, 1)
    )
    inputs = {"embedding": F.col("embedding")}
    return with_computed_columns(
        nodes, inputs, find_nearest_pivots, "nearest array<int>", values_per_chunk
    )


def _find_links(nodes: DataFrame, min_cosine: float, index: PivotIndex) -> DataFrame:
    """Return each linked ``node`` with its per-bucket ``links`` count and union-find ``root``."""
    num_nodes, max_dim = nodes.agg(
        F.count("*"), F.nvl(F.max(F.size("embedding")), F.lit(1))
    ).first()
    sample_size = max(
        1, min(8 * math.isqrt(num_nodes), index.max_pivots, _SAMPLE_VALUES // max_dim)
    )
    sample = (
        nodes.select("embedding")
        .orderBy(F.xxhash64("embedding"))
        .limit(sample_size)
        .toArrow()
    )
    pivots = choose_pivots(
        normalize_rows(to_matrix(sample["embedding"], max_dim)), min_cosine
    )
    depth = min(index.depth, len(pivots))
    signatures = stage(_with_nearest_pivots(nodes, pivots, depth).drop("first_id"))

    join_keys = ["label", "width", "pivot"]
    posting_columns = {
        "width": F.size("embedding"),
        "pivot": F.explode(F.slice("nearest", 1, index.posted)),
    }
    postings = signatures.select(
        "*", *(column.alias(name) for name, column in posting_columns.items())
    )
    num_blocks = F.ceil(F.col("count") / index.block_rows).cast("int")
    posting_lists = postings.groupBy(*join_keys).count().filter("count > 1")
    posting_lists = stage(
        posting_lists.withColumns(
            {"blocks": num_blocks, "list": F.monotonically_increasing_id()}
        )
    )
    total_values = posting_lists.agg(
        F.sum(F.col("count") * F.col("blocks") * F.col("width"))
    ).first()[0]

    block_id = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    block_pairs = spread_join(postings, posting_lists, join_keys).select(
        *["list", "pivot", "node", "copies", "embedding", "nearest"],
        block_id.alias("own"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"),
    )
    block_pairs = block_pairs.withColumns(
        {"low": F.least("own", "other"), "high": F.greatest("own", "other")}
    )
    bucket = F.xxhash64("list", "low", "high") % compute_bucket_count(
        nodes, total_values, _VALUES_PER_BATCH
    )

    def verify_candidates(table: pa.Table) -> pa.Table:
        return _compare_block_pairs(
            table, min_cosine, index.posted, min(index.min_shared, depth)
        )

    by_bucket = block_pairs.withColumn("bucket", F.abs(bucket)).groupBy("bucket")
    links = stage(
        by_bucket.applyInArrow(verify_candidates, "node long, links long, root long")
    )
    release(signatures, posting_lists)
    return links


def _compare_block_pairs(
    table: pa.Table, min_cosine: float, prefix_len: int, min_shared: int
) -> pa.Table:
    """Verify each block pair's candidates, counting each only in its lowest shared posting list."""
    table = table.sort_by([(name, "ascending") for name in ("list", "low", "high")])
    list_ids, low_blocks, high_blocks, block_ids, pivots, copy_counts = (
        table[name].to_numpy()
        for name in ("list", "low", "high", "own", "pivot", "copies")
    )
    unit_vectors = normalize_rows(to_matrix(table["embedding"]))
    signatures = to_matrix(table["nearest"]).astype(int)
    nodes, node_indices = np.unique(table["node"].to_numpy(), return_inverse=True)
    link_counts = np.zeros(len(nodes), np.int64)
    union_find = UnionFind(len(nodes))

    for start, size in zip(*find_runs(list_ids, low_blocks, high_blocks)):
        rows = np.arange(start, start + size)
        left = rows[block_ids[rows] == low_blocks[start]]
        right = rows[block_ids[rows] == high_blocks[start]]
        candidates = (
            _count_shared_pivots(signatures[left], signatures[right]) >= min_shared
        )
        if low_blocks[start] == high_blocks[start]:
            candidates = np.triu(candidates, 1)
        lower_pivots = np.where(
            signatures[left, :prefix_len] < pivots[start],
            signatures[left, :prefix_len],
            -1,
        )
        candidates &= (
            _count_shared_pivots(lower_pivots, signatures[right, :prefix_len]) == 0
        )
        left_mask = candidates.any(axis=1)
        right_mask = candidates.any(axis=0)
        left = left[left_mask]
        right = right[right_mask]
        candidates = candidates[left_mask][:, right_mask]
        src, dst = np.nonzero(
            candidates & (unit_vectors[left] @ unit_vectors[right].T >= min_cosine)
        )
        src, dst = left[src], right[dst]
        np.add.at(link_counts, node_indices[src], copy_counts[dst])
        np.add.at(link_counts, node_indices[dst], copy_counts[src])
        union_find.link(node_indices[src], node_indices[dst])
    return pa.table(
        {"node": nodes, "links": link_counts, "root": nodes[union_find.roots]}
    ).filter(link_counts > 0)


def _count_shared_pivots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the pivots that each row of ``left`` shares with each row of ``right``."""
    pivots, pivot_indices = np.unique(np.vstack([left, right]), return_inverse=True)
    membership = np.zeros((len(pivots), len(right)), np.uint8)
    membership[pivot_indices[len(left) :], np.arange(len(right))[:, None]] = 1
    return membership[pivot_indices[: len(left)]].sum(axis=1, dtype=np.uint8)

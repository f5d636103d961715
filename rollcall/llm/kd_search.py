"""Exact top-k search with one KD-tree per shard.

Shards are searched in waves that grow by a factor of 16. Each query's k-th best score so far is its
threshold for the next wave, so later trees prune bounding boxes that cannot reach it and later
tasks emit very few rows. Queries are partitioned into blocks; a task holds one shard and one block.
"""

import heapq
import itertools
import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.arrays import find_runs, spans
from rollcall.llm.frames import stage
from rollcall.llm.vectors import to_matrix, is_finite
from rollcall.operators.ranking import top_k_per_key
from rollcall.stores.scratch import release

_WAVE_GROWTH = 16
_ROUNDING_TOLERANCE = 1e-9


class Metric(NamedTuple):
    """Functions computing query-to-point ``scores`` and their upper ``bounds`` over a box."""

    scores: Callable[[np.ndarray, np.ndarray], np.ndarray]
    bounds: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


INNER_PRODUCT = Metric(
    lambda queries, points: queries @ points.T,
    lambda queries, low, high: np.maximum(queries * low, queries * high).sum(axis=1),
)

# The score is the negated squared distance, so that higher is still better.
EUCLIDEAN = Metric(
    lambda queries, points: -np.column_stack(
        [np.square(queries - p).sum(axis=1) for p in points]
    ),
    lambda queries, low, high: -np.square(queries - queries.clip(low, high)).sum(
        axis=1
    ),
)


class KdTree:
    """A KD-tree split at the median of the widest dimension, with a tight bounding box per node."""

    def __init__(self, points: np.ndarray, ids: np.ndarray, leaf_rows: int):
        self.low = points.min(axis=0)
        self.high = points.max(axis=0)
        self.children: list[KdTree] = []
        if len(points) <= leaf_rows:
            self.points, self.ids = points, ids
        else:
            middle = len(points) // 2
            order = np.argpartition(points[:, np.argmax(self.high - self.low)], middle)
            halves = np.split(order, [middle])
            self.children = [
                KdTree(points[half], ids[half], leaf_rows) for half in halves
            ]

    def search(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray,
        min_scores: np.ndarray,
        k: int,
        metric: Metric,
        party: int = 256,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` scores at or above its minimum score, and their ids.

        Queries traverse the tree best-first in batches of up to ``party``. A query prunes any node
        whose upper bound is below its k-th best score. Unfilled results have a score of ``-inf``.
        """
        scores = np.full((len(queries), k), -np.inf)
        ids = np.zeros((len(queries), k), np.int64)
        thresholds = min_scores.copy()
        frontier = []
        tiebreaker = itertools.count()

        def enqueue(node: KdTree, rows: np.ndarray) -> None:
            bounds = metric.bounds(queries[rows], node.low, node.high)
            bounds += _ROUNDING_TOLERANCE * np.abs(bounds)
            active = np.flatnonzero(bounds >= thresholds[rows])
            active = active[np.argsort(-bounds[active])]
            for start in range(0, len(active), party):
                batch = active[start : start + party]
                entry = (
                    -bounds[batch[0]],
                    next(tiebreaker),
                    node,
                    rows[batch],
                    bounds[batch],
                )
                heapq.heappush(frontier, entry)

        enqueue(self, np.arange(len(queries)))
        while frontier:
            *_, node, rows, bounds = heapq.heappop(frontier)
            rows = rows[bounds >= thresholds[rows]]
            for child in node.children:
                enqueue(child, rows)
            if len(rows) and not node.children:
                leaf_scores = metric.scores(queries[rows], node.points)
                not_self = query_ids[rows, None] != node.ids
                hit, point = np.nonzero(
                    (leaf_scores >= thresholds[rows, None]) & not_self
                )
                updated = _update_top_k(
                    scores, ids, rows[hit], leaf_scores[hit, point], node.ids[point]
                )
                thresholds[updated] = np.maximum(
                    thresholds[updated], scores[updated, -1]
                )
        return scores, ids


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    metric: Metric = INNER_PRODUCT,
    shard_values: int = 1 << 19,
    leaf_rows: int = 128,
) -> DataFrame:
    """Find the top ``k`` rows of ``vectors`` for each row of ``queries``, or all if fewer exist.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``,
    a 1-based ``rank``, ``vec_id`` and ``score``, breaking ties by lowest id. A query never matches
    its own id. Rows with duplicate ids are separate queries and separate candidates. Rows with a
    null id or a null or non-finite vector are dropped, and short vectors are zero-padded. Scores
    are doubles, so they are exact for integers up to 2**53.

    Each shard and each query block holds about ``shard_values`` vector components.
    """
    points_df = _stage_with_row_ids(vectors, "row")
    queries_df = _stage_with_row_ids(queries, "query")
    agg_exprs = F.count("*"), F.greatest(F.max(F.size("embedding")), F.lit(1))
    counts, widths = zip(
        *(df.agg(*agg_exprs).first() for df in (points_df, queries_df))
    )
    num_shards, num_blocks = (
        max(1, math.ceil(count * max(widths) / shard_values)) for count in counts
    )
    sharded = points_df.withColumn(
        "shard", _hash_partition_id(F.col("row"), num_shards)
    )
    search = partial(_search_shard, k, metric, leaf_rows, max(widths))

    best = None
    next_shard = 0
    wave_queries = queries_df.withColumn("floor", F.lit(None).cast("double"))
    while next_shard < num_shards:
        wave = range(next_shard, min(max(1, next_shard * _WAVE_GROWTH), num_shards))
        wave_points = sharded.filter(F.col("shard").between(wave[0], wave[-1]))
        left = wave_points.withColumn("block", _explode_range(range(num_blocks)))
        right = wave_queries.withColumn("shard", _explode_range(wave))
        right = right.withColumn(
            "block", _hash_partition_id(F.col("query"), num_blocks)
        )
        cogrouped = left.groupBy("shard", "block").cogroup(
            right.groupBy("shard", "block")
        )
        hits = cogrouped.applyInArrow(
            search, "query long, query_id long, vec_id long, score double"
        )
        if best is not None:
            hits = hits.union(best.drop("rank_no"))
        previous = best
        best = stage(top_k_per_key(hits, ["query"], [F.desc("score"), "vec_id"], k))
        if previous is not None:
            release(previous)
        min_scores = best.filter(F.col("rank_no") == k).selectExpr(
            "query", "score AS floor"
        )
        wave_queries = queries_df.join(min_scores, "query", "left")
        next_shard = wave.stop
    release(points_df, queries_df)
    return best.selectExpr("query_id", "rank_no AS rank", "vec_id", "score")


def _stage_with_row_ids(df: DataFrame, row_id_col: str) -> DataFrame:
    """Materialize the rows with a non-null id and a finite vector, adding a unique row id."""
    valid_df = df.filter(is_finite("embedding") & F.isnotnull("vec_id"))
    row_id = F.monotonically_increasing_id().alias(row_id_col)
    return stage(valid_df.select(F.col("vec_id").cast("long"), "embedding", row_id))


def _hash_partition_id(key: Column, num_partitions: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_partitions)).cast("int")


def _explode_range(values: range) -> Column:
    return F.explode(F.sequence(F.lit(values[0]), F.lit(values[-1])))


def _search_shard(
    k: int, metric: Metric, leaf_rows: int, width: int, shard: pa.Table, block: pa.Table
) -> pa.Table:
    scores = np.zeros((0, k))
    ids = np.zeros((0, k), np.int64)
    if len(shard) and len(block):
        tree = KdTree(
            to_matrix(shard["embedding"], width), shard["vec_id"].to_numpy(), leaf_rows
        )
        queries = to_matrix(block["embedding"], width)
        min_scores = block["floor"].fill_null(-np.inf)
        scores, ids = tree.search(
            queries, block["vec_id"].to_numpy(), min_scores.to_numpy(), k, metric
        )
    is_filled = scores > -np.inf
    query_keys = block.select(["query", "vec_id"]).take(np.nonzero(is_filled)[0])
    columns = [*query_keys.columns, ids[is_filled], scores[is_filled]]
    return pa.table(columns, names=["query", "query_id", "vec_id", "score"])


def _update_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    rows: np.ndarray,
    hit_scores: np.ndarray,
    hit_ids: np.ndarray,
) -> np.ndarray:
    """Merge hits in place into the top k of the queries in ``rows``, and return those queries."""
    k = scores.shape[1]
    updated = np.flatnonzero(np.bincount(rows))
    rows = np.concatenate([np.repeat(updated, k), rows])
    hit_scores = np.concatenate([scores[updated].ravel(), hit_scores])
    hit_ids = np.concatenate([ids[updated].ravel(), hit_ids])
    order = np.lexsort([hit_ids, -hit_scores, rows])
    best = order[spans(find_runs(rows[order])[0], np.full(len(updated), k))].reshape(
        -1, k
    )
    scores[updated], ids[updated] = hit_scores[best], hit_ids[best]
    return updated

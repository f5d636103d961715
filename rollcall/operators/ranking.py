"""Global and per-key top-k selection. Each operator reduces its input before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranking_order(metric: str, tiebreakers: Sequence[str]) -> list[Column]:
    """Return the standard order: ``metric`` descending, then ``tiebreakers`` ascending, nulls last."""
    return [F.desc(metric), *(F.asc_nulls_last(name) for name in tiebreakers)]


def top_k_rows(
    rows: DataFrame, order: Sequence[Column], k: int, alike_in: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``rank_no``. Each task emits at most ``k`` rows.

    ``alike_in`` lists constant columns to partition the window by. They do not change the result,
    but avoid Spark's unpartitioned window warning in services that rank every few seconds.
    """
    rank_no = F.row_number().over(Window.partitionBy(*alike_in).orderBy(*order))
    return rows.orderBy(*order).limit(k).select(rank_no.alias("rank_no"), *rows.columns)


def top_k_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows per key with a 1-based ``rank_no``.

    Spark applies the limit on both sides of the shuffle, so a hot key sends ``k`` rows per task.
    """
    rank_no = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank_no", rank_no).filter(F.col("rank_no") <= k)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key when sorted by the ``order`` columns."""
    return _pick_per_key(rows, keys, order, F.max)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key when sorted by the ``order`` columns."""
    return _pick_per_key(rows, keys, order, F.min)


def _pick_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    other_columns = [name for name in rows.columns if name not in (*keys, *order)]
    aggregated = rows.groupBy(*keys).agg(
        agg_func(F.struct(*order, *other_columns)).alias("picked")
    )
    return aggregated.select(*keys, "picked.*")

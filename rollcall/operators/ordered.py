"""Running aggregates and lag values for keys too large to sort in one task.

A plain window sends all rows of a key to one task. Here each key's rows are split into contiguous
blocks in sort order. Only one summary row per block goes through a per-key window. The result
seeds the next block's aggregates, so the blocks can be scanned in parallel.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.stores.scratch import materialize

_BLOCK = "_block"
_IS_DATA = "_is_data"


class Running(NamedTuple):
    """A cumulative aggregate over the rows up to the current one.

    ``aggregate`` must be able to merge its own partial results, like ``sum``, ``min`` and ``max``.
    """

    aggregate: Callable[[Column | str], Column]
    value: Column
    include_current: bool = True

    @classmethod
    def count(cls) -> "Running":
        """Return a running count, which is the 1-based row number within each key."""
        return cls(F.sum, F.lit(1).cast("long"))


class OrderedRows:
    """Rows partitioned by ``keys`` and split into blocks in ascending ``order``."""

    def __init__(
        self, blocked_df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ):
        self._blocked = blocked_df
        self.keys = list(keys)
        self.order = list(order)

    @classmethod
    def by_number(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        sequence_column: str,
        block_bits: int = 12,
    ) -> "OrderedRows":
        """Order by an integer column that is unique within each key.

        Blocks are ranges of that column, so each has at most ``2 ** block_bits`` rows.
        """
        return cls(
            df.withColumn(_BLOCK, F.shiftright(sequence_column, block_bits)),
            keys,
            [sequence_column],
        )

    @classmethod
    def by_columns(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        blocks: int | None = None,
    ) -> "OrderedRows":
        """Order by arbitrary columns, regardless of their value distribution.

        Blocks are range partitions. They are materialized because the partition boundaries come
        from a sample and would change on recomputation.
        """
        partition_args = [] if blocks is None else [blocks]
        partitioned = df.repartitionByRange(*partition_args, *keys, *order)
        return cls(
            materialize(partitioned.withColumn(_BLOCK, F.spark_partition_id())),
            keys,
            order,
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with the columns added so far."""
        return self._blocked.drop(_BLOCK)

    def with_running(self, **aggregates: Running) -> "OrderedRows":
        """Add running aggregates. Those excluding the current row are null on each key's first row."""
        inputs = self._blocked.withColumns(
            {name: spec.value for name, spec in aggregates.items()}
        )
        seeded = inputs.withColumn(_IS_DATA, F.lit(True)).unionByName(
            self._openers(inputs, aggregates), allowMissingColumns=True
        )
        block_window = Window.partitionBy(*self.keys, _BLOCK).orderBy(
            _IS_DATA, *self.order
        )
        accumulated = seeded.withColumns(
            {
                name: spec.aggregate(name).over(
                    _cumulative_window(block_window, spec.include_current)
                )
                for name, spec in aggregates.items()
            }
        )
        return OrderedRows(
            accumulated.filter(_IS_DATA).drop(_IS_DATA), self.keys, self.order
        )

    def with_position(self) -> "OrderedRows":
        """Add ``position``, the 1-based row number within each key."""
        return self.with_running(position=Running.count())

    def previous(self, *columns: str) -> Running:
        """Build a ``with_running`` spec for a struct of the previous row's sort key and ``columns``."""
        return Running(F.max, F.struct(*self.order, *columns), include_current=False)

    def with_previous(self, *columns: str) -> "OrderedRows":
        """Add the struct ``previous``, which is null on each key's first row."""
        return self.with_running(previous=self.previous(*columns))

    def _openers(self, inputs: DataFrame, aggregates: dict[str, Running]) -> DataFrame:
        """Return a seed row aggregating all earlier blocks, for each block after a key's first."""
        summaries = inputs.groupBy(*self.keys, _BLOCK).agg(
            *(spec.aggregate(name).alias(name) for name, spec in aggregates.items())
        )
        key_window = Window.partitionBy(*self.keys).orderBy(_BLOCK)
        preceding_window = _cumulative_window(key_window, include_current=False)
        seed_rows = summaries.select(
            *self.keys,
            _BLOCK,
            *(
                spec.aggregate(name).over(preceding_window).alias(name)
                for name, spec in aggregates.items()
            ),
            (F.row_number().over(key_window) > 1).alias("follows"),
        )
        return (
            seed_rows.filter("follows")
            .drop("follows")
            .withColumn(_IS_DATA, F.lit(False))
        )


def _cumulative_window(window, include_current: bool):
    return window.rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)

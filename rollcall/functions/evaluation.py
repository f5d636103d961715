"""Helpers to avoid repeated evaluation of Spark expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def prevent_filter_pushdown(column: Column) -> Column:
    """Block predicate pushdown, which would duplicate an expensive expression in the filter.

    Use it as a top-level column, not nested in another expression. It works because Spark cannot
    push a filter on a generator's output below the generator.
    """
    return F.explode(F.array(column))

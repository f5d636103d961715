"""Helpers for validating vector columns and processing them as NumPy matrices within a task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector_col: str) -> Column:
    """Return whether a vector is non-null and contains only finite values."""
    return F.forall(vector_col, lambda x: F.abs(x) < float("inf")).eqNullSafe(True)


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Return a float64 matrix with one row per vector, zero-padded or truncated to ``width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(initial=0), width or 0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, rescaling to avoid overflow and underflow. Zero rows stay zero."""
    scaled = np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))[1]
    )
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 0.5)

"""Helpers for validating vector columns and converting them to NumPy matrices."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, forall, lit

from fridayrank.llm.arrays import Ragged


def is_finite(vector: Column | str) -> Column:
    """Return whether the vector is non-null and all its components are finite."""
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return coalesce(all_finite, lit(False))


def as_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one zero-padded row per vector."""
    vectors = Ragged.from_arrow(list_array)
    value_mask = np.arange(vectors.sizes.max(initial=0)) < vectors.sizes[:, None]
    matrix = np.zeros(value_mask.shape, vectors.values.dtype)
    matrix[value_mask] = vectors.values
    return matrix


def to_unit_vectors(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize vectors in float64, avoiding overflow and underflow. Zero vectors stay zero."""
    matrix = as_matrix(list_array).astype(np.float64)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))
    matrix = np.ldexp(matrix, -exponents)
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def pad_to_width(matrix: np.ndarray, width: int) -> np.ndarray:
    """Right-pad the matrix with zeros to at least ``width`` columns."""
    return np.pad(matrix, ((0, 0), (0, max(width - matrix.shape[1], 0))))

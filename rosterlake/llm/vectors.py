"""Vector helpers shared by the embedding operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, exists, forall, lit, zip_with


def is_valid_vector(vector_col: str) -> Column:
    """Check that all components of a vector are finite and at least one is non-zero."""
    all_finite = forall(vector_col, lambda x: F.abs(x) < float("inf"))
    return coalesce(all_finite & exists(vector_col, lambda x: x != 0), lit(False))


def inner_product(left_col: str, right_col: str) -> Column:
    """Compute the dot product of two equal-length vectors in double precision."""
    products = zip_with(left_col, right_col, lambda a, b: a.cast("double") * b)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def as_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert valid, equal-length vectors to a float64 matrix with one row per vector."""
    components = vectors.combine_chunks().flatten().to_numpy()
    return components.astype(np.float64).reshape(len(vectors), -1)


def l2_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    # Scale by the largest absolute component first to avoid overflow or underflow when squaring.
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)

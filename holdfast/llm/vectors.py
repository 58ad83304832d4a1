"""Shared helpers for the embedding operators. Vectors are integer-valued, so summation order cannot affect results."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.batches import list_offsets

# Squared norms below these limits keep inner products and squared distances exact in float64 and int64, respectively.
_FLOAT64_EXACT_LIMIT = 2.0**50
_INT64_EXACT_LIMIT = 2.0**61


def with_integer_vectors(df: DataFrame, scale: int = 256) -> DataFrame:
    """Replace ``embedding`` with ``vector``, multiplying each component by ``scale`` and rounding down.

    Rows are dropped if the embedding is null or has a null, infinite or NaN component.
    """
    is_finite = F.forall(
        "embedding", lambda value: F.abs(value.cast("double")) < float("inf")
    )
    vector = F.transform(
        "embedding", lambda value: F.floor(value.cast("double") * scale)
    )
    return df.where(is_finite).withColumn("vector", vector).drop("embedding")


def matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Convert a column of integer vectors to a matrix with one row per vector, zero-padding shorter vectors."""
    padded = np.zeros((len(vectors), dimension), np.int64)
    padded[np.arange(dimension) < np.diff(list_offsets(vectors))[:, None]] = (
        vectors.flatten().to_numpy()
    )
    if _max_squared_norm(padded) >= _INT64_EXACT_LIMIT:
        raise OverflowError(
            "a vector is too long for its distances to fit 64 bits; choose a smaller scale"
        )
    return padded


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norms along the last axis."""
    return np.einsum("...i,...i->...", vectors, vectors)


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the exact pairwise inner products between the rows of two integer matrices."""
    if max(_max_squared_norm(left), _max_squared_norm(right)) < _FLOAT64_EXACT_LIMIT:
        return (left.astype(float) @ right.T.astype(float)).astype(np.int64)
    return left @ right.T


def _max_squared_norm(vectors: np.ndarray) -> float:
    return squared_norms(vectors.astype(float)).max(initial=0)

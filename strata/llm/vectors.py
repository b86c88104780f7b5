"""Embedding columns as matrices, shared by the vector operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str | Column) -> Column:
    """Whether a vector has a direction: not NULL, not zero, and every component a finite number."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """One row per vector, in double precision. All vectors must be of one length."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
        vectors = pa.concat_arrays(vectors.chunks) if isinstance(vectors, pa.ChunkedArray) else vectors
    if not len(vectors):
        return np.zeros((0, 0))
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def sample(vectors: DataFrame, rows: int, id_col: str = "vec_id", vector_col: str = "vector") -> np.ndarray:
    """The `rows` vectors whose ids have the smallest hashes, for fitting an index."""
    drawn = vectors.select(vector_col, F.xxhash64(id_col).alias("_h"), id_col).orderBy("_h", id_col).limit(rows).select(vector_col)
    return matrix(drawn.toArrow()[vector_col])

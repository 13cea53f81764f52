"""Embedding vectors as whole numbers, so that sums and products of them are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(rows: DataFrame, vector_col: str, scale: int = 256) -> DataFrame:
    """``rows`` with a further last column ``x``, the vector's components times ``scale``, rounded down.

    Rows whose vector is null or holds a null or non-finite component are left out.
    """
    usable = F.forall(vector_col, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    x = F.transform(vector_col, lambda v: F.floor(v.cast("double") * scale).cast("long"))
    return rows.where(F.col(vector_col).isNotNull() & usable).withColumn("x", x)


def matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """One row of 64-bit integers per vector; shorter vectors end in zeros."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    if (sizes == dimensions).all():
        return values.reshape(len(vectors), dimensions)
    out = np.zeros((len(vectors), dimensions), np.int64)
    out[np.arange(dimensions) < sizes[:, None]] = values
    return out

"""Columns of vectors: which are usable, and their rows as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column | str) -> Column:
    """Whether a vector is not NULL and holds neither NULL nor a non-finite number."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    numbers = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce(vector.isNotNull() & numbers, F.lit(False))


def matrix(vectors: pa.Array, dtype: type = np.float64) -> np.ndarray:
    """Vectors of equal length without NULLs as one matrix, a row for each."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False)
    return flat.reshape(len(vectors), -1) if len(vectors) else flat.reshape(0, 0)


def common_size(vectors: DataFrame, column: str = "embedding") -> int:
    """The length that most vectors have, of equally common ones the largest; 0 if there are no vectors."""
    sizes = vectors.groupBy(F.size(column).alias("size")).agg(F.count("*").alias("n"))
    most = sizes.where("size > 0").agg(F.max(F.struct("n", "size"))["size"]).first()[0]
    return most or 0

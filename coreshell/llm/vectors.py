"""Embedding vectors as whole numbers, so that their sums and products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Larger components could leave the whole numbers that a double holds exactly.
LARGEST = 1 << 20


def whole_vector(vector: Column, scale: int) -> Column:
    """Every component ``x`` of ``vector`` as ``floor(scale * x)``; over ``LARGEST`` raises."""
    whole = F.transform(vector, lambda v: F.floor(v.cast("double") * scale))
    too_large = F.exists(whole, lambda v: (v > LARGEST) | (v < -LARGEST))
    return F.when(too_large, F.raise_error(F.lit(f"vector component over {LARGEST} / {scale}"))).otherwise(
        F.transform(whole, lambda v: v.cast("int"))
    )


def usable(vector: Column, dimension: int) -> Column:
    """True for vectors of ``dimension`` components that are all finite numbers."""
    finite = F.forall(vector, lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    return F.coalesce((F.size(vector) == dimension) & finite, F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """A column of equally long lists as a matrix with one row per list."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def lists(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as an Arrow column of lists."""
    offsets = np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.ravel()))

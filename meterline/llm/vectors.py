"""Embedding vectors as exact whole numbers, for operators that compare them in blocks.

Scaled and floored components make inner products and distances exact, so that
results don't depend on how rows are spread over tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Sums up to here are exact in doubles, whose matrix product is the fast one.
EXACT_IN_DOUBLES = 1 << 53


def is_usable(vector: Column, size: int, scale: int) -> Column:
    """Whether a vector has exactly ``size`` components and each can be scaled.

    NULL, NaN and infinite components can't, nor can those so large that a
    squared distance wouldn't fit a long.
    """
    most = math.isqrt((1 << 60) // size) // 2

    def fits(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return (scaled >= -most) & (scaled < most + 1)  # NaN counts as larger than any number

    return F.coalesce((F.size(vector) == size) & F.forall(vector, fits), F.lit(False))


def whole_components(column: pa.Array | pa.ChunkedArray, size: int, scale: int) -> np.ndarray:
    """The components of usable vectors as ``floor(scale * x)``, one row per vector."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    values = np.asarray(column.flatten()).astype(np.float64)
    return np.floor(values.reshape(-1, size) * scale).astype(np.int64)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact inner product of every row of ``a`` with every row of ``b``."""
    most = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[1]
    if most < EXACT_IN_DOUBLES:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T

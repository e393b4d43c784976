"""Embedding rows for numpy: valid vectors, and tiles that hold many of them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_valid(vector: str) -> Column:
    """Not null or empty, no null or non-finite component, and not zero throughout."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def tiles(rows: DataFrame, keys: list[str], columns: list[str], size: int, tile: str = "tile") -> DataFrame:
    """Rows of equal ``keys`` gathered in lists ``rows`` of about ``size``, numbered by ``tile`` from 0 within the keys."""
    counts = rows.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / size).alias("_tiles"))
    own = F.pmod(F.xxhash64("key"), F.col("_tiles"))
    return (rows.join(counts, keys).groupBy(*keys, own.alias(tile))
            .agg(F.collect_list(F.struct(*columns)).alias("rows")))


def matrix(vectors: pa.Array) -> np.ndarray:
    """Equally long vectors as the rows of a float64 matrix."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1)


def units(vectors: np.ndarray) -> np.ndarray:
    """The rows scaled to length 1, safe for very large and very small components."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]

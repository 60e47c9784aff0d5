"""Vectors as whole numbers, so that sums and distances are exact and the same on every machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 1024


def whole_vectors(table: DataFrame, column: str = "embedding", scale: int = SCALE) -> DataFrame:
    """The rows of ``table`` whose vector is usable, with ``vector``: each component times ``scale``, rounded down.

    A vector is usable unless it is null or holds a null, an infinity or a NaN.
    """
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return table.where(finite).withColumn("vector", F.transform(column, lambda x: F.floor(x.cast("double") * scale)))


def as_matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Lists of whole numbers as rows of a matrix; lists shorter than ``width`` end in zeros."""
    numbers, lengths = lists.flatten().to_numpy(), pc.list_value_length(lists).to_numpy()
    if (lengths == width).all():
        return numbers.reshape(-1, width)
    rows = np.zeros((len(lists), width), np.int64)
    rows[np.arange(width) < lengths[:, None]] = numbers
    return rows


def exact_type(bound: int) -> type:
    """The fastest type in which whole numbers up to ``bound`` add up exactly."""
    return np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else object

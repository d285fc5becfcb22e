"""Embeddings as whole numbers, so that sums and products over them are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(table: DataFrame, scale: int, column: str = "embedding", output: str = "vector") -> DataFrame:
    """``table`` with ``output``: every entry of ``column`` times ``scale``, rounded down, as bigint.

    Rows whose vector is null or holds a null, NaN or infinite entry are left
    out.  Other columns stay; ``output`` replaces a column of that name.
    """

    def unusable(entry):
        return entry.isNull() | F.isnan(entry) | (F.abs(entry) == float("inf"))

    usable = table.where(F.col(column).isNotNull()).where(~F.exists(column, unusable))
    return usable.withColumn(output, F.transform(column, lambda entry: F.floor(entry.cast("double") * scale).cast("bigint")))


def matrix(column: pa.Array) -> np.ndarray:
    """A batch of vectors of one length as the rows of an int64 matrix."""
    entries = column.flatten().to_numpy()
    return entries.reshape(len(column), -1) if len(entries) else np.zeros((len(column), 0), np.int64)

"""Vectors in whole numbers, so that sums and inner products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A component becomes this many times its value, rounded down.
SCALE = 256
#: Components may reach this size; beyond it, inner products would not fit 64 bits.
MOST = 1 << 19


def whole_numbers(vector: Column) -> Column:
    """The components of ``vector`` as integers; null for a null or empty vector and one with null or non-finite components.

    A finite component of ``MOST`` or more raises an error.
    """
    double = F.transform(vector, lambda x: x.cast("double"))
    usable = (F.size(vector) > 0) & F.forall(double, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    whole = lambda x: F.when(F.abs(x) < MOST, F.floor(x * SCALE).cast("int")).otherwise(F.raise_error(F.lit(f"a vector's component is {MOST} or more")).cast("int"))
    return F.when(F.coalesce(usable, F.lit(False)), F.transform(double, whole))


def matrix(lists: pa.Array, columns: int) -> np.ndarray:
    """Lists of ``columns`` integers each as the rows of a matrix."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, columns)


def lists(values: np.ndarray) -> pa.Array:
    """The rows of a matrix as lists."""
    rows, columns = values.shape
    return pa.ListArray.from_arrays(np.arange(rows + 1, dtype=np.int32) * columns, pa.array(values.ravel()))

"""Arrow columns of vectors as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def vector_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row of doubles per vector.

    Shorter vectors end in zeros; NULL components are NaN, and so is all of a
    NULL vector.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    width = int(max(lengths, default=0))
    matrix = np.zeros((len(column), max(width, 1)))
    matrix[:, :width][np.arange(width) < lengths[:, None]] = values
    matrix[pc.is_null(column).to_numpy(zero_copy_only=False)] = np.nan
    return matrix

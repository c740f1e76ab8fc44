"""Reading vector columns inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def finite_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The places and the matrix of the vectors of each width.

    Null and empty vectors, and those with a null or non-finite entry, are left out.
    """
    widths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)  # null becomes NaN
    starts = np.cumsum(widths) - widths
    for width in np.unique(widths[widths > 0]):
        places = np.flatnonzero(widths == width)
        matrix = values[starts[places][:, None] + np.arange(width)]
        good = np.isfinite(matrix).all(axis=1)
        if good.any():
            yield places[good], matrix[good]

"""Columns of vectors as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def scaled_vectors(column: pa.Array, scale: int, largest: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and floor(scale * entry) of all vectors that have entries, every one finite.

    Scaled entries of ``largest`` or more count as infinite.
    """
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    rows, width = np.flatnonzero(sizes), int(sizes.max(initial=0))
    if (sizes[rows] != width).any():
        raise ValueError(f"vectors differ in length: {sorted(set(sizes[rows].tolist()))}")
    entries = pc.list_flatten(column).cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(len(rows), width)
    scaled = np.floor(entries * scale)
    whole = (np.abs(scaled) < largest).all(1)  # false for NaN too, which NULL entries have become
    return rows[whole], scaled[whole].astype(np.int64)

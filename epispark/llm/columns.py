"""Arrow columns made straight from NumPy arrays.

``pa.array`` would load pandas first, which takes 40 MB in every Python worker.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def number_column(values: np.ndarray | list[int]) -> pa.Array:
    """A column without nulls of 64-bit whole or floating-point numbers."""
    values = np.ascontiguousarray(values, None if len(values) else np.int64)
    return pa.Array.from_buffers(pa.float64() if values.dtype == np.float64 else pa.int64(), len(values), [None, pa.py_buffer(values.tobytes())])


def list_column(lists: list[np.ndarray]) -> pa.Array:
    """A column of lists of 64-bit whole numbers."""
    ends = np.zeros(len(lists) + 1, np.int32)
    np.cumsum([len(v) for v in lists], out=ends[1:])
    values = number_column(np.concatenate([np.empty(0, np.int64), *lists]))
    return pa.Array.from_buffers(pa.list_(pa.int64()), len(lists), [None, pa.py_buffer(ends.tobytes())], children=[values])

"""Reading sorted partitions group by group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.Table]:
    """Tables of at least ``rows`` rows (the last may have fewer) in which no
    group is cut. ``key`` numbers the groups, whose rows follow each other."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy()
        last = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if keys[0] != keys[-1] else 0
        ends = last or (held and held[-1][key][-1].as_py() != keys[0])
        if ends and size + last >= rows:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held, size, batch = [], 0, batch.slice(last)
        held.append(batch)
        size += batch.num_rows
    if held:
        yield pa.Table.from_batches(held)

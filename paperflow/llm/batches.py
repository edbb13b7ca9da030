"""Helpers for functions that read sorted Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int, rows: int) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows or more that hold every group of their rows completely.

    The batches must be sorted by their first ``keys`` columns, which are numbers without nulls.
    """
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        table = pa.Table.from_batches(held)
        change = np.zeros(len(table) - 1, bool)
        for k in range(keys):
            values = table.column(k).to_numpy()
            change |= values[1:] != values[:-1]
        ends = np.flatnonzero(change)
        if len(ends):
            yield table.slice(0, ends[-1] + 1)
            held = table.slice(ends[-1] + 1).to_batches()
        count = sum(b.num_rows for b in held)
    if count:
        yield pa.Table.from_batches(held)

"""Groups of rows in tasks whose rows arrive sorted by a key."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """The rows of each run of equal ``keys`` (integers, never null) as one batch.

    Holds one group and one batch at a time, so callers bound the size of a group.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        values = np.stack([batch[k].to_numpy() for k in keys])
        cuts = (np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1).tolist()
        if held and (values[:, 0] != last).any():
            yield _joined(held)
            held = []
        for lo, hi in zip([0, *cuts], [*cuts, len(batch)]):
            if lo:
                yield _joined(held)
                held = []
            held.append(batch.slice(lo, hi - lo))
        last = values[:, -1]
    if held:
        yield _joined(held)


def _joined(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    return parts[0] if len(parts) == 1 else pa.Table.from_batches(parts).combine_chunks().to_batches()[0]

"""Whole groups of a sorted stream of Arrow batches.

``applyInPandas`` starts a call per group, which is slow for millions of groups
of two or three rows. After ``repartition`` and ``sortWithinPartitions`` on the
same columns, a task sees each group's rows in a row; this helper hands over many
groups at once and holds back only the last, unfinished one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches that end where a group ends, with each group's first row (one more entry at the end).

    ``keys`` are integer columns without nulls.
    """
    held: list[pa.RecordBatch] = []

    def starts(batch: pa.RecordBatch) -> np.ndarray:
        new = np.zeros(batch.num_rows, bool)
        new[:1] = True
        for key in keys:
            v = batch[key].to_numpy(zero_copy_only=False)
            new[1:] |= v[1:] != v[:-1]
        return np.flatnonzero(new)

    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if all(batch[k][-1].equals(held[0][k][0]) for k in keys):
            continue  # one group so far
        together = pa.concat_batches(held)
        first = starts(together)
        held = [together.slice(first[-1])]
        yield together.slice(0, first[-1]), first
    if held:
        together = pa.concat_batches(held)
        yield together, np.append(starts(together), together.num_rows)

"""Groups of rows from sorted record batches, without one Python call into Spark for each group."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def sorted_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Runs of rows with equal integer ``keys``; the rows come sorted, and a group may span batches."""
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        values = np.stack([table[key].to_numpy() for key in keys])
        cuts = (np.flatnonzero((values[:, 1:] != values[:, :-1]).any(0)) + 1).tolist()
        if held and (values[:, 0] != last).any():
            cuts = [0, *cuts]
        last, at = values[:, -1], 0
        for cut in cuts:
            held.append(table.slice(at, cut - at))
            yield pa.concat_tables(held)
            held, at = [], cut
        held.append(table.slice(at))
    if held:
        yield pa.concat_tables(held)

"""Packing token ids into rows of fixed length for training.

Documents are encoded and packed inside the task that reads them, in pools
of bounded size, so nothing is shuffled. A document longer than a row is
cut into full rows and a rest. Rests go by falling length into the row with
the least room that still holds them (best fit decreasing); a segment tree
over the free room finds that row in a few steps.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farelink.llm.byte_bpe import encoded_blocks, merged_pieces, read_ranks

ROW_TOKENS = 2048
# Tokens packed together; a larger pool wastes less room and takes more memory.
POOL_TOKENS = 1_000_000
# Merged pieces remembered by a process: more than in plain encoding, as no ids go through a second task here.
CACHE_PIECES = 500_000


class RoomTree:
    """Open rows by free room, in a segment tree that counts them."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._counts = [0] * (2 * self._leaves)
        self._rows: list[list[int]] = [[] for _ in range(self._leaves)]

    def _change(self, room: int, by: int) -> None:
        node = room + self._leaves
        while node:
            self._counts[node] += by
            node >>= 1

    def add(self, row: int, room: int) -> None:
        self._rows[room].append(row)
        self._change(room, 1)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the row of least room that is at least ``size``, and its room."""
        node = size + self._leaves
        while not self._counts[node]:
            # The next subtree to the right, from the nearest left child on the way up.
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node *= 2
            if not self._counts[node]:
                node += 1
        room = node - self._leaves
        self._change(room, -1)
        return self._rows[room].pop(), room


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Rows of (item, from, to): every token of every item stands in exactly one row of at most ``capacity``."""
    rows, rests = [], []
    for item, length in enumerate(lengths):
        whole = length - length % capacity
        rows += [[(item, at, at + capacity)] for at in range(0, whole, capacity)]
        if length > whole:
            rests.append((length - whole, item, whole))
    tree = RoomTree(capacity)
    for size, item, at in sorted(rests, key=lambda x: (-x[0], x[1])):
        found = tree.take_tightest(size)
        if found is None:
            found = len(rows), capacity
            rows.append([])
        row, room = found
        rows[row].append((item, at, at + size))
        if room > size:
            tree.add(row, room - size)
    return rows


def pack_documents(docs: DataFrame, vocabulary: str, row_tokens: int = ROW_TOKENS,
                   pool_tokens: int = POOL_TOKENS) -> DataFrame:
    """Rows of up to ``row_tokens`` token ids that together hold every token of ``docs`` once.

    * ``ids``: the ids of the row as little-endian unsigned 32-bit integers, not padded
    * ``doc_ids``, ``doc_starts``: per segment its document and its first token's position there
    * ``segment_ends``: the running sum of segment lengths, beginning with 0
    * ``positions``: position of each token, in the form of ``ids``, beginning at 0 in every segment

    Null and empty texts have no tokens and stand in no row. Rows of ``docs``
    sharing an id are packed as separate documents. Which documents
    share a row depends on how the input is split into tasks. Other columns
    are dropped.
    """
    if row_tokens < 1:
        raise ValueError("row_tokens must be at least 1")
    names = ["ids", "doc_ids", "doc_starts", "segment_ends", "positions"]
    count = np.arange(row_tokens, dtype="<u4")

    def packed(doc_ids: list[int | None], ids: list[np.ndarray]) -> pa.RecordBatch:
        rows = best_fit_decreasing(list(map(len, ids)), row_tokens)
        return pa.RecordBatch.from_arrays([
            pa.array([b"".join([ids[i][a:b].tobytes() for i, a, b in row]) for row in rows], pa.binary()),
            pa.array([[doc_ids[i] for i, _, _ in row] for row in rows], pa.list_(pa.int64())),
            pa.array([[a for _, a, _ in row] for row in rows], pa.list_(pa.int64())),
            pa.array([np.cumsum([0, *(b - a for _, a, b in row)]) for row in rows], pa.list_(pa.int32())),
            pa.array([b"".join([count[:b - a].tobytes() for _, a, b in row]) for row in rows], pa.binary()),
        ], names)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, ids, held = [], [], 0
        for rows, found in encoded_blocks(batches, read_ranks(vocabulary), "text", CACHE_PIECES, merged_pieces(vocabulary)):
            doc_ids += rows.column(0).to_pylist()
            ids += [np.frombuffer(x, "<u4") for x in found]
            held += sum(map(len, found)) // 4
            if held >= pool_tokens:
                yield packed(doc_ids, ids)
                doc_ids, ids, held = [], [], 0
        if held:
            yield packed(doc_ids, ids)

    return docs.select("doc_id", "text").mapInArrow(
        run, "ids binary, doc_ids array<bigint>, doc_starts array<bigint>, segment_ends array<int>, positions binary")

"""Byte-level BPE encoding and decoding of text columns.

Texts are cut into pieces (``pretokens``) and each piece is merged by the
ranks of the vocabulary. Merged pieces are kept in a cache of bounded size
that the tasks of a worker process share, so the pair merging runs about once
for each different piece that the process meets.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import compress
from operator import not_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType

from farelink.llm.pretokens import piece_starts, pieces
from farelink.llm.text_arrays import add_columns, text_blocks

# Pieces remembered by a worker process; a full cache starts anew, which changes nothing but time.
CACHE_PIECES = 100_000
# Bytes of text cut into pieces at a time. A piece takes many times its bytes while it is a Python object.
BLOCK_BYTES = 250_000
VOCABULARY = "byte_bpe_50k.tiktoken"


def default_vocabulary() -> str:
    """Path of the rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


@cache
def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 and number. The rank is the id."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class Merger:
    """Joins the bytes of pieces into tokens: the neighbours of lowest rank first, the leftmost of equals."""

    # Longer pieces are merged one at a time with a heap, as the array rounds grow with the length.
    LONG = 64

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        self._none = max(ranks.values()) + 1
        self._byte = np.array([ranks[bytes([i])] for i in range(256)], np.int64)
        joined = sorted((ranks[token[:i]] << 32 | ranks[token[i:]], rank) for token, rank in ranks.items()
                        for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks)
        self._pairs, self._joined = np.array(joined, np.int64).T.copy()

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self._pairs, pair), len(self._pairs) - 1)
        return np.where(self._pairs[at] == pair, self._joined[at], self._none)

    def merge_long(self, piece: bytes) -> bytes:
        """The ids of one piece of any length in O(n log n) steps."""
        ranks, n = self._ranks, len(piece)
        end, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(ranks[piece[i:i + 2]], i, i + 2) for i in range(n - 1) if piece[i:i + 2] in ranks]
        heapify(heap)
        while heap:
            _, i, stop = heappop(heap)
            middle = end[i]
            # Stale when one of the two tokens has changed since.
            if not middle or middle >= n or end[middle] != stop:
                continue
            end[i], end[middle] = stop, 0
            if stop < n:
                before[stop] = i
                if (pair := piece[i:end[stop]]) in ranks:
                    heappush(heap, (ranks[pair], i, end[stop]))
            if i and (pair := piece[before[i]:stop]) in ranks:
                heappush(heap, (ranks[pair], before[i], stop))
        return np.array([ranks[piece[i:e]] for i, e in enumerate(end) if e], "<u4").tobytes()

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece (none empty) as little-endian unsigned 32-bit integers.

        A piece that is a token itself is that token, whatever merging would give.
        """
        whole = list(map(self._ranks.get, pieces))
        out = [b"" if rank is None else rank.to_bytes(4, "little") for rank in whole]
        rest = [i for i, rank in enumerate(whole) if rank is None]
        short = [i for i in rest if len(pieces[i]) <= self.LONG]
        for i in set(rest).difference(short):
            out[i] = self.merge_long(pieces[i])
        if not short:
            return out
        token = self._byte[np.frombuffer(b"".join([pieces[i] for i in short]), np.uint8)]
        owner = np.repeat(np.arange(len(short)), [len(pieces[i]) for i in short])
        done_tokens, done_owners = [], []
        rank = np.full(len(token), self._none)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        rank[inside] = self._rank(token[inside], token[inside + 1])
        while len(token):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            counts = np.diff(first, append=len(token))
            low = np.minimum.reduceat(rank, first)
            live = np.repeat(low < self._none, counts)
            done_tokens.append(token[~live])
            done_owners.append(owner[~live])
            hits = np.flatnonzero(live & (rank == np.repeat(low, counts)))
            hits = hits[np.diff(owner[hits], prepend=-1) != 0]
            token[hits] = rank[hits]
            live[hits + 1] = False
            place = np.cumsum(live) - 1
            token, owner, rank, hits = token[live], owner[live], rank[live], place[hits]
            for at in (hits, hits[hits > 0] - 1):
                near = at[at + 1 < len(token)]
                joint = owner[near] == owner[near + 1]
                rank[at] = self._none
                rank[near[joint]] = self._rank(token[near[joint]], token[near[joint] + 1])
        owner = np.concatenate(done_owners)
        order = np.argsort(owner, kind="stable")
        raw = np.concatenate(done_tokens)[order].astype("<u4").tobytes()
        ends = (np.cumsum(np.bincount(owner, minlength=len(short))) * 4).tolist()
        for i, a, b in zip(short, [0, *ends], ends):
            out[i] = raw[a:b]
        return out


@cache
def merged_pieces(vocabulary: str) -> tuple[Merger, dict[bytes, bytes]]:
    """What the tasks of one process share: the merger, and the ids of pieces merged so far."""
    return Merger(read_ranks(vocabulary)), {}


def encoded_blocks(batches: Iterable[pa.RecordBatch], ranks: dict[bytes, int], text: str, cache_pieces: int = CACHE_PIECES,
                   shared: tuple[Merger, dict[bytes, bytes]] | None = None) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Blocks of rows with the ids of each row. ``shared`` are the ``merged_pieces`` to use and add to."""
    merger, known = shared or (Merger(ranks), {})
    for rows, data, offsets in text_blocks(batches, text, BLOCK_BYTES):
        starts = piece_starts(data, offsets)
        found = pieces(data, starts)
        if len(known) > cache_pieces:
            known.clear()
        ids = list(map(known.get, found))
        # No piece is empty, and so none has empty ids.
        missing = list(compress(range(len(ids)), map(not_, ids)))
        if missing:
            new = list({found[i] for i in missing})
            known.update(zip(new, merger.merge(new)))
            for i in missing:
                ids[i] = known[found[i]]
        first = np.searchsorted(starts, offsets).tolist()
        yield rows, [b"".join(ids[a:b]) for a, b in zip(first, first[1:])]


def encode(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids",
           offsets: str | None = None) -> DataFrame:
    """Add ``ids``: the token ids of ``text``, as little-endian unsigned 32-bit integers in a binary column.

    ``offsets`` names a further binary column for the byte position where
    each token ends, in the same form; with it any run of tokens can be
    found in the text again. A null or empty text has no tokens. Special
    tokens are ordinary text. Columns of these names are replaced.
    ``vocabulary`` is read by every worker.
    """

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[pa.Array]]]:
        ranks = read_ranks(vocabulary)
        lengths = np.zeros(max(ranks.values()) + 1, "<u4")
        lengths[list(ranks.values())] = list(map(len, ranks))
        for rows, found in encoded_blocks(batches, ranks, text, shared=merged_pieces(vocabulary)):
            columns = [pa.array(found, pa.binary())]
            if offsets:
                ends = [np.cumsum(lengths[np.frombuffer(x, "<u4")], dtype="<u4").tobytes() for x in found]
                columns.append(pa.array(ends, pa.binary()))
            yield rows, columns

    return add_columns(docs, dict.fromkeys([ids] + [offsets] * bool(offsets), BinaryType()), compute)


def decode(encoded: DataFrame, vocabulary: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add ``decoded``, the UTF-8 bytes of the text, from the binary column ``ids`` of ``encode``. Null gives null."""

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[pa.Array]]]:
        tokens = {rank: token for token, rank in read_ranks(vocabulary).items()}
        for rows in batches:
            texts = [None if x is None else b"".join(map(tokens.__getitem__, np.frombuffer(x, "<u4").tolist()))
                     for x in rows.column(rows.schema.get_field_index(ids)).to_pylist()]
            yield rows, [pa.array(texts, pa.binary())]

    return add_columns(encoded, {decoded: BinaryType()}, compute)

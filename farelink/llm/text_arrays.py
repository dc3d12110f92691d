"""Words and their hashes from Arrow text columns, computed on whole byte arrays.

Tasks hand in Arrow record batches; the text of a batch is one UTF-8 byte
buffer with offsets, so words are found and hashed by array operations and
no Python object is made per word. A word is a maximal run of bytes other
than space and ``\\t \\n \\v \\f \\r``; hashing can lower-case A-Z on the way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

# Bytes of text handled at a time; a longer document is a block of its own.
BLOCK_BYTES = 2_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_rng = np.random.default_rng(20)
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Masks of the first 0 to 8 bytes of a little-endian number.
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
# Words of more bytes are hashed one at a time.
_LONG_WORD = 256
# An odd base and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of a base modulo 2**64, extended when a longer text comes."""

    def __init__(self, base: int) -> None:
        self._base = base
        self._values = np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        while len(self._values) < n:
            step = np.uint64(pow(self._base, len(self._values), 2**64))
            self._values = np.concatenate([self._values, self._values * step])
        return self._values[:n]


_POWERS, _INVERSES = _Powers(_BASE), _Powers(_INVERSE)


def text_blocks(batches: Iterable[pa.RecordBatch], text: str = "text",
                block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into blocks of about ``block_bytes`` of text.

    Yields the rows of each block, its bytes and the row offsets into them.
    A null text counts as empty.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(batch.schema.get_field_index(text)).cast(pa.large_string()).fill_null("")
        _, offsets, data = column.buffers()
        at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
        everything = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        row = 0
        while row < len(column):
            end = max(row + 1, int(np.searchsorted(at, at[row] + block_bytes, side="right")) - 1)
            yield batch.slice(row, end - row), everything[at[row]:at[end]], at[row:end + 1] - at[row]
            row = end


@dataclass
class Words:
    """Words of a block: byte spans, and per row the position of its first word (one more at the end)."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Spans of all words; none crosses from one row into the next."""
    solid = ~_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    begins = solid.copy()
    begins[1:] &= ~solid[:-1] | cut[1:-1]
    stops = solid.copy()
    stops[:-1] &= ~solid[1:] | cut[1:-1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


class RunningHash:
    """64-bit hashes of any stretches of a block of bytes, from one running sum."""

    def __init__(self, data: np.ndarray, codes: np.ndarray = _BYTE_CODES) -> None:
        values = codes[data]
        values *= _POWERS.upto(len(data))
        self._total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values, out=self._total[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the stretches from ``starts`` to before ``ends``."""
        return mix((self._total[ends] - self._total[starts]) * _INVERSES.upto(len(self._total))[starts])

    def of_length(self, n: int) -> np.ndarray:
        """Hashes of all stretches of ``n`` bytes, by position."""
        return mix((self._total[n:] - self._total[:-n]) * _INVERSES.upto(len(self._total))[:-n])


def hash_words(data: np.ndarray, words: Words, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of every word, which takes in eight bytes at a time."""
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[:-8] = _LOWER[data] if lower else data
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    left = words.ends - words.starts
    total = mix(left.astype(np.uint64))
    for i in np.flatnonzero(left > _LONG_WORD):
        total[i] = int.from_bytes(blake2b(padded[words.starts[i]:words.ends[i]], digest_size=8).digest(), "little")
    live, at = np.flatnonzero(left <= _LONG_WORD), 0
    while len(live):
        total[live] = mix(total[live] ^ eights[words.starts[live] + at] & _FIRST_BYTES[np.minimum(left[live] - at, 8)])
        at += 8
        live = live[left[live] > at]
    return total


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Distinct sorted hashes of the ``size``-word shingles of one text.

    A text of fewer words has its whole word sequence as one shingle; a
    text of no words has none.
    """
    n = min(size, len(hashes))
    if not n:
        return hashes[:0]
    total = np.full(len(hashes) - n + 1, n, np.uint64)
    for i in range(n):
        total = mix(total + hashes[i:len(hashes) - n + 1 + i])
    return np.unique(total)


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with leading underscores until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def add_columns(docs: DataFrame, added: dict[str, DataType], compute: Callable, without: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` without the columns ``without`` and with the columns ``added``, which replace columns of the same names.

    ``compute`` runs in the tasks. It takes the record batches and yields,
    for runs of their rows in order, the rows and the added columns.
    """
    kept = [c for c in docs.columns if c not in added and c not in without]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, columns in compute(batches):
            own = [rows.column(rows.schema.get_field_index(c)) for c in kept]
            yield pa.RecordBatch.from_arrays([*own, *columns], [*kept, *added])

    schema = StructType([*docs.select(*kept).schema, *(StructField(name, kind) for name, kind in added.items())])
    return docs.mapInArrow(run, schema)

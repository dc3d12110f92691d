"""Cutting text into pre-tokens without a regular expression.

The pieces are those of the pattern that byte-level BPE vocabularies of this
family are used with::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Every byte is taken as a transition function on the class of the current
character: the first byte of a character sets the class, a continuation byte
keeps it. Such functions compose associatively, so one scan gives the class
at every byte of a block at once; boundaries then follow from neighbours.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import numpy as np

_LETTER, _NUMBER, _SPACE, _OTHER = 1, 2, 3, 4
# Code points with the Unicode property White_Space.
_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# What may follow an apostrophe to make a piece of its own.
_SHORT, _LONG = (b"s", b"t", b"m", b"d"), (b"re", b"ve", b"ll")


@cache
def _classes() -> np.ndarray:
    """The class of every code point."""
    kinds = {"L": _LETTER, "N": _NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(sys.maxunicode + 1)), np.uint8)
    table[_WHITE_SPACE] = _SPACE
    return table


def _byte_classes(data: np.ndarray, lead: np.ndarray) -> np.ndarray:
    """The class of the character that each byte belongs to."""
    table = _classes()
    classes = table[:256][data]
    at = np.flatnonzero(data >= 0xC0)
    if len(at):
        wide = np.concatenate([data, np.zeros(3, np.uint8)])
        b0, b1, b2, b3 = (wide[at + i].astype(np.uint32) for i in range(4))
        b1, b2, b3 = b1 & 63, b2 & 63, b3 & 63
        code = np.where(b0 < 0xE0, (b0 & 31) << 6 | b1, np.where(
            b0 < 0xF0, (b0 & 15) << 12 | b1 << 6 | b2, (b0 & 7) << 18 | b1 << 12 | b2 << 6 | b3))
        classes[at] = table[code]
        index = np.arange(len(data), dtype=np.int32 if len(data) < 2**31 else np.int64)
        index[~lead] = 0
        classes = classes[np.maximum.accumulate(index)]
    return classes


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions where pieces begin in a block of texts; ``offsets`` are the bounds of the texts."""
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    lead = (data & 0xC0) != 0x80
    classes = _byte_classes(data, lead)
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    space = classes == _SPACE
    starts = np.zeros(n + 1, bool)
    # A new class begins a piece, but a blank right before it is taken in.
    starts[1:n] = (classes[1:] != classes[:-1]) & ((data[:-1] != 0x20) | space[1:])
    # The last white space before other text is a piece of its own, or the beginning of the next.
    last = np.flatnonzero(space[:-1] & ~space[1:] & ~cut[1:n])
    while len(last):
        starts[last[lead[last]]] = True
        last = last[~lead[last]] - 1
    starts |= cut
    quotes = np.flatnonzero((data == 0x27) & starts[:n])
    if len(quotes):
        end = offsets[np.searchsorted(offsets, quotes, side="right")]
        wide = np.concatenate([data, np.zeros(2, np.uint8)])
        one, two = wide[quotes + 1], wide[quotes + 2]
        short = np.isin(one, np.frombuffer(b"".join(_SHORT), np.uint8)) & (quotes + 2 <= end)
        long = np.zeros(len(quotes), bool)
        for a, b in _LONG:
            long |= (one == a) & (two == b)
        long &= quotes + 3 <= end
        starts[quotes[short | long] + 1] = False
        starts[quotes[short] + 2] = True
        starts[quotes[long] + 3] = True
    return np.flatnonzero(starts[:n])


def pieces(data: np.ndarray, starts: np.ndarray) -> list[bytes]:
    """The pieces of a block as byte strings."""
    raw, at = data.tobytes(), starts.tolist()
    return [raw[a:b] for a, b in zip(at, [*at[1:], len(raw)])]

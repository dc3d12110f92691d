"""Token counts of texts under a unigram model, without writing the tokens.

The model is a vocabulary whose tokens are rated by rank after Zipf's law:
a token of rank r costs log(r + 2). A piece of text is cut into the tokens
of least total cost, and the fewest of them among equals.

The different pieces of a block form a trie. It is walked depth first, in
sorted order, and the least cost of a prefix is computed once for all
pieces that share it; a piece's count is read off where it ends.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farelink.llm.byte_bpe import CACHE_PIECES, read_ranks
from farelink.llm.pretokens import piece_starts, pieces
from farelink.llm.text_arrays import text_blocks

# Costs are whole numbers with the number of tokens in the low bits, so ties go to fewer tokens.
_COUNT_BITS = 32
_UNIT = 1 << 20


def token_costs(ranks: dict[bytes, int]) -> dict[bytes, int]:
    """What each token adds to a sum: its cost in the high bits, one token in the low bits."""
    return {token: (round(math.log(rank + 2) * _UNIT) << _COUNT_BITS) + 1 for token, rank in ranks.items()}


class PrefixTrie:
    """Least costs of prefixes, shared by pieces that begin alike."""

    def __init__(self, costs: dict[bytes, int]) -> None:
        self._costs = costs
        # The ends of tokens: a search to the left stops at the first string that ends no token.
        self._tails = {token[i:] for token in costs for i in range(len(token))}

    def counts(self, pieces: list[bytes]) -> list[int]:
        """Number of tokens of each piece; ``pieces`` are sorted and differ."""
        costs, tails, mask = self._costs, self._tails, (1 << _COUNT_BITS) - 1
        best, last, out = [0], b"", []
        for piece in pieces:
            shared, most = 0, min(len(piece), len(last))
            while shared < most and piece[shared] == last[shared]:
                shared += 1
            del best[shared + 1:]
            for end in range(shared + 1, len(piece) + 1):
                start = end - 1
                low = best[start] + costs[piece[start:end]]
                while start:
                    start -= 1
                    tail = piece[start:end]
                    if tail not in tails:
                        break
                    if tail in costs and (cost := best[start] + costs[tail]) < low:
                        low = cost
                best.append(low)
            out.append(best[-1] & mask)
            last = piece
        return out


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, n_pieces, n_tokens) for each row of ``docs``, those sharing an id included. A null or empty text has none of either."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, known = PrefixTrie(token_costs(read_ranks(vocabulary))), {}
        for rows, data, offsets in text_blocks(batches):
            starts = piece_starts(data, offsets)
            found = pieces(data, starts)
            if len(known) > CACHE_PIECES:
                known.clear()
            new = sorted(set(found).difference(known))
            known.update(zip(new, trie.counts(new)))
            total = np.zeros(len(found) + 1, np.int64)
            np.cumsum(np.fromiter(map(known.__getitem__, found), np.int64, len(found)), out=total[1:])
            first = np.searchsorted(starts, offsets)
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(np.diff(first)), pa.array(np.diff(total[first]))],
                                             ["doc_id", "n_pieces", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, n_pieces bigint, n_tokens bigint")

"""Pre-tokens, byte-level BPE, token counts and packing."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import tiktoken

from farelink.llm import byte_bpe, packing, token_counts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Made-up texts: every way in which pieces of these kinds can meet.
PARTS = ["'", "s", "t", "re", "ll", "ve", "m", "d", " ", "  ", "\n", " ", " ", "　", "é", "ß", "中", "😀", "1", "٣",
         "!", "-", "\t", "\x1c", "́", "a", "B", "", "\x85"]
SCHEMA = "doc_id bigint, text string, ids string"


def odd_texts(n: int) -> list[str | None]:
    draw = random.Random(3)
    texts = ["".join(draw.choice(PARTS) for _ in range(draw.randint(0, 14))) for _ in range(n)]
    return [*texts, None, "", "'", "'s", "x" * 3000, "ab" * 5000, "the" * 900]


def reference() -> tuple[dict[bytes, int], tiktoken.Encoding]:
    ranks = byte_bpe.read_ranks(byte_bpe.default_vocabulary())
    return ranks, tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_those_of_the_public_library():
    ranks, encoding = reference()
    batch = pa.RecordBatch.from_arrays([pa.array(odd_texts(20_000))], ["text"])
    for rows, found in byte_bpe.encoded_blocks([batch], ranks, "text"):
        for text, ids in zip(rows.column(0).to_pylist(), found):
            assert np.frombuffer(ids, "<u4").tolist() == encoding.encode_ordinary(text or ""), repr(text)


def test_a_large_batch_is_cut_into_pieces_bit_by_bit():
    ranks, encoding = reference()
    text = "some words " * 1000
    batch = pa.RecordBatch.from_arrays([pa.array([text] * 100)], ["text"])
    blocks = list(byte_bpe.encoded_blocks([batch], ranks, "text"))
    assert all(rows.num_rows * len(text) <= 250_000 for rows, _ in blocks)
    want = encoding.encode_ordinary(text)
    assert [np.frombuffer(ids, "<u4").tolist() for _, found in blocks for ids in found] == [want] * 100


def test_a_piece_that_is_a_token_stays_whole():
    ranks, _ = reference()
    tokens = list(ranks)
    assert byte_bpe.Merger(ranks).merge(tokens) == [ranks[t].to_bytes(4, "little") for t in tokens]
    # A made-up vocabulary in which merging "abc" would end at "ab" and "c".
    ranks = {bytes([i]): i for i in range(256)} | {b"ab": 256, b"abcd": 257, b"x" * 70: 258}
    encoding = tiktoken.Encoding("made-up", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text in ("abcd", "abcde", "x" * 70, "x" * 71):
        assert np.frombuffer(byte_bpe.Merger(ranks).merge([text.encode()])[0], "<u4").tolist() == encoding.encode_ordinary(text)


def test_decoding_gives_the_text_back(spark):
    """A column that is already named like the result is replaced."""
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(odd_texts(300))] + [(None, "a b", None)], SCHEMA)
    path = byte_bpe.default_vocabulary()
    encoded = byte_bpe.encode(docs, path, offsets="ends")
    assert encoded.columns == ["doc_id", "text", "ids", "ends"]
    for row in byte_bpe.decode(encoded, path).collect():
        assert bytes(row.decoded).decode() == (row.text or "")
        assert not row.ends or np.frombuffer(row.ends, "<u4")[-1] == len(row.decoded)
    assert byte_bpe.encode(docs.limit(0), path).count() == 0


def test_pieces_merged_by_one_task_are_known_to_the_next(monkeypatch):
    ranks, encoding = reference()
    merged, merge = [], byte_bpe.Merger.merge
    monkeypatch.setattr(byte_bpe.Merger, "merge", lambda self, pieces: merged.extend(pieces) or merge(self, pieces))
    text = "zyxomatic quorbles, 12 quorbles"
    for _ in range(2):
        batch = pa.RecordBatch.from_arrays([pa.array([text])], ["text"])
        shared = byte_bpe.merged_pieces(byte_bpe.default_vocabulary())
        (_, found), = byte_bpe.encoded_blocks([batch], ranks, "text", shared=shared)
        assert np.frombuffer(found[0], "<u4").tolist() == encoding.encode_ordinary(text)
    assert merged.count(b" quorbles") == 1


def test_best_fit_packs_like_a_plain_search():
    draw = random.Random(1)
    for _ in range(200):
        room, lengths = draw.randint(1, 40), [draw.randint(0, 90) for _ in range(draw.randint(0, 40))]
        rows, used = packing.best_fit_decreasing(lengths, room), []
        for rest in sorted((n % room for n in lengths if n % room), reverse=True):
            fits = [i for i, u in enumerate(used) if u + rest <= room]
            if fits:
                used[max(fits, key=lambda i: used[i])] += rest
            else:
                used.append(rest)
        assert len(rows) == sum(n // room for n in lengths) + len(used)
        assert all(sum(b - a for _, a, b in row) <= room for row in rows)
        assert sorted((i, p) for row in rows for i, a, b in row for p in range(a, b)) == [(i, p) for i, n in enumerate(lengths) for p in range(n)]


def test_packed_rows_hold_every_token_once(spark):
    _, encoding = reference()
    texts = dict(enumerate(odd_texts(200)))
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], SCHEMA)
    found = defaultdict(dict)
    for row in packing.pack_documents(docs, byte_bpe.default_vocabulary(), row_tokens=64).collect():
        ids, ends = np.frombuffer(row.ids, "<u4").tolist(), row.segment_ends
        assert len(ids) == ends[-1] <= 64
        assert np.frombuffer(row.positions, "<u4").tolist() == [p for a, b in zip(ends, ends[1:]) for p in range(b - a)]
        for doc, start, a, b in zip(row.doc_ids, row.doc_starts, ends, ends[1:]):
            found[doc][start] = ids[a:b]
    for i, text in texts.items():
        assert sum((found[i][at] for at in sorted(found[i])), []) == encoding.encode_ordinary(text or "")


def test_shared_prefixes_give_the_least_cost():
    costs = token_counts.token_costs(reference()[0])

    def plain(piece: bytes) -> int:
        best = [0]
        for end in range(1, len(piece) + 1):
            best.append(min(best[a] + costs[piece[a:end]] for a in range(end) if piece[a:end] in costs))
        return best[-1] % 2**32

    draw = random.Random(2)
    pieces = sorted({bytes(draw.choice(b"the inaoXr\xc3\xa9-") for _ in range(draw.randint(1, 14))) for _ in range(2000)})
    assert token_counts.PrefixTrie(costs).counts(pieces) == list(map(plain, pieces))


def test_token_counts_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, ""), (2, "", ""), (None, "the", ""), (3, "the the", ""), (3, "the the", "")], SCHEMA)
    rows = token_counts.count_tokens(docs, byte_bpe.default_vocabulary()).collect()
    assert sorted((r.doc_id or 0, r.n_pieces, r.n_tokens) for r in rows) == [(0, 1, 1), (1, 0, 0), (2, 0, 0), (3, 2, 2), (3, 2, 2)]

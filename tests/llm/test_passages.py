"""Repeated passages against a plain search over all windows."""

from __future__ import annotations

import random

import pyarrow as pa

from pyspark.sql import functions as F

from farelink.llm import passages
from farelink.llm.passages import drop_repeated_passages


def plain(rows: list[tuple], width: int) -> dict:
    first, out = {}, {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - width + 1):
            if first.setdefault(data[at:at + width], i) < i:
                gone[at:at + width] = b"\x01" * width
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)
    return out


def test_passages_of_earlier_documents_go(spark):
    """Made-up texts: shared passages cut and edited at random, one in a third of the documents, and texts of one letter."""
    draw = random.Random(9)
    passages = ["".join(draw.choice("abcdeé ") for _ in range(draw.randint(45, 300))) for _ in range(12)]
    rows = []
    for i in range(300):
        parts = [passages[0]] * (i % 3 == 0)
        for _ in range(draw.randint(0, 5)):
            p = draw.choice(passages)
            a = draw.randrange(len(p))
            parts += [p[a:] if draw.random() < 0.5 else p[:a] + "x" + p[a + 1:], "".join(draw.choice("abcdeé ") for _ in range(draw.randint(0, 60)))]
        rows.append((i * 7 % 401, "".join(parts)))
    rows += [(500, None), (501, ""), (502, "z" * 49), (503, "z" * 50), (504, "z" * 51), (505, "z" * 300), (506, rows[5][1])]
    docs = spark.createDataFrame([(i, t, "old") for i, t in rows] + [(None, rows[0][1], "")], "doc_id bigint, text string, kept string")
    docs = docs.withColumns({"_id": F.lit(1), "_SPANS": F.lit(2)})
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in drop_repeated_passages(docs).collect()}
    assert found.pop(None)[1:] == (0, 0, rows[0][1].encode())
    assert found == plain(rows, 50)
    assert drop_repeated_passages(docs.limit(0)).count() == 0


def test_a_passage_in_most_documents_is_compared_in_parts(spark):
    """Made-up texts: one passage between different surroundings, so that nearly every document has runs of its own under its keys."""
    draw = random.Random(4)
    letters = lambda n: "".join(draw.choice("abcdefgh ") for _ in range(n))
    passage = letters(200)
    rows = [(i, letters(draw.randint(0, 70)) + passage[draw.choice([0, 0, 3]):] + letters(draw.randint(0, 70))) for i in range(600)]
    rows += [(i, "z" * (i - 500)) for i in range(600, 640)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in drop_repeated_passages(docs, part_bytes=2000).collect()}
    assert found == plain(rows, 50)


def test_runs_of_one_key_are_held_up_to_a_bound():
    """However many runs a key has, no more than two parts and a run of text are compared at once, and none is left out."""
    keys = [1] * 3 + [2] * 5000 + [3] * 2
    runs = pa.RecordBatch.from_pydict({"key": pa.array(keys), "part": pa.array([0] * len(keys), pa.int32()), "doc_id": pa.array(range(len(keys))),
                                       "start": pa.array([0] * len(keys), pa.int32()), "text": pa.array([b"x" * 80] * len(keys))})
    parts = list(passages._parts([runs.slice(a, 700) for a in range(0, len(keys), 700)], 10_000))
    assert max(sum(map(len, table["text"].to_pylist())) for table, _ in parts) <= 20_080
    assert [x for table, _ in parts for x in table["doc_id"].to_pylist()] == list(range(len(keys)))
    assert [x for _, whole in parts for x in whole.tolist()] == [k != 2 for k in keys]

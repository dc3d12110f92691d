"""Toxicity, fingerprints and source mixing."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelink.llm import fingerprints, mixing, toxicity


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return [spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet") for name in ("documents", "labels")]


def test_toxicity_ranks_held_out_documents(tables):
    docs, labels = tables
    held = F.col("doc_id") % 3 == 0
    marks = labels.select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.train(docs, marks.where(~held))
    rows = toxicity.score(docs, model).where(held).join(marks, "doc_id").select("label", "score").collect()
    good, bad = ([r.score for r in rows if r.label == k] for k in (0, 1))
    assert np.mean([a < b for a in good for b in bad]) > 0.85
    assert np.mean([(r.score >= 0.5) == r.label for r in rows]) > 0.9
    assert len(model.slots) < 2000


def test_toxicity_without_evidence(spark, tables):
    odd = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (None, "word", None)], "doc_id bigint, text string, score string")
    model = toxicity.train(odd, spark.createDataFrame([(1, None), (None, 1)], "doc_id bigint, label int"))
    assert [r.score < 0.01 for r in toxicity.score(odd, model).collect()] == [True] * 3


def test_fingerprints_agree_as_often_as_texts_are_alike(spark, tables):
    texts = [r.text for r in tables[0].orderBy("doc_id").limit(300).collect()]
    rows = [(i, a, a[:len(a) * 2 // 3] + b[:len(b) // 3]) for i, (a, b) in enumerate(zip(texts, texts[1:]))]
    rows += [(900, None, ""), (901, " ", "a b"), (902, "b a", "a b")]
    table = spark.createDataFrame(rows, "k bigint, a string, b string").repartition("k")
    prints = fingerprints.fingerprints(table, "k", ["a", "b"])
    found = {r.k: r for r in prints.select("k", "a", "b", fingerprints.likeness(F.col("a"), F.col("b")).alias("near")).collect()}
    assert 900 not in found and found[901].near == 0 and found[901].a is None and found[902].near == 1
    errors = []
    for k, a, b in rows[:-3]:
        x, y = Counter(a.split()), Counter(b.split())
        errors.append(found[k].near - sum((x & y).values()) / sum((x | y).values()))
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.12
    # The standard error of a share is largest at one half.
    assert 0.5 / len(found[902].a) ** 0.5 < 0.08


def plain_targets(sizes: dict) -> dict:
    order = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, left = {}, 1.5 * sum(sizes.values())
    while free := [s for s in order if s not in target]:
        unit = left / sum(weight[s] for s in free)
        full = [s for s in free if weight[s] * unit >= 2 * sizes[s]]
        if not full:
            return target | {s: weight[s] * unit for s in free}
        for s in full:
            target[s] = 2 * sizes[s]
            left -= target[s]
    return target


def test_mix_meets_its_targets(spark):
    rows = [(i, " ".join(["w"] * (i * 37 % 90)), ["a", "b", "Z", "ä", None, "big"][min(i % 9, 5)], "x") for i in range(700)]
    rows += [(800, None, "empty", "x"), (801, " \n", "empty", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, size string").selectExpr("*", "size as _size", "1 as _taken", "2 as _pass")
    mix = mixing.mix_sources(docs, block_words=16)
    found = mix.documents.collect()
    assert len(found) == len(rows) and all(0 <= r.taken <= 2 * r.size for r in found)
    sizes, taken = Counter(), Counter()
    for r in found:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
    want = plain_targets(sizes)
    assert all(r.target == pytest.approx(want[r.source]) and r.source_size == sizes[r.source] for r in found)
    assert all(abs(taken[s] - want[s]) <= 1 for s in want)
    texts = defaultdict(int)
    for r in mixing.mixed_texts(docs, mix).collect():
        texts[r.doc_id] += len(r.text.split())
    assert {r.doc_id: r.taken for r in found if r.taken} == texts


def test_schedule_keeps_proportions_all_along(spark):
    sources = spark.createDataFrame([(1, 40_000, 60_000.0), (2, 40_000, 20_000.0), (3, 900, 1000.0)], "src bigint, source_size bigint, target double")
    slots = [r.src for r in mixing.slot_schedule(sources, 10).orderBy("slot").collect()]
    for at in range(500, len(slots), 500):
        assert abs(slots[:at].count(1) / at - 60 / 81) < 0.02


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, source string")
    assert mixing.mix_sources(docs).documents.count() == 0
    assert toxicity.score(docs, toxicity.train(docs, docs.selectExpr("doc_id", "1 as label"))).count() == 0
    assert fingerprints.fingerprints(docs, "doc_id", ["text"]).count() == 0

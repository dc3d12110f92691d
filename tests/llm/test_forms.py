"""Infilling, line labelling and vector codes, each against a plain version."""

from __future__ import annotations

import hashlib
import itertools
import math
import re
from collections import Counter

import numpy as np
import pytest

from farelink.llm import boilerplate, infilling, vector_codes
from farelink.llm.text_arrays import find_words, hash_words

SPACES = r"[^\x20\x09-\x0D]+"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_infill(doc_id, text):
    text, n = text or "", len(text or "")
    digest = sha(f"1:{'' if doc_id is None else doc_id}")
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return "plain", n, None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    pre, mid, suf = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return "spm", n, a, b - a, f"<S>{suf}<P>{pre}<M>{mid}"
    return "psm", n, a, b - a, f"<P>{pre}<S>{suf}<M>{mid}"


def test_infilled_texts_and_what_is_restored(spark):
    rows = [(i, "aé\U0001f600ß\n漢 "[i % 3:] * (i % 7)) for i in range(120)]
    rows += [(200, None), (201, ""), (202, "a <S> mark"), (203, "<P"), (204, "x" * 50_000 + "é" * 30_000), (None, "no id"),
             (7, "the same id again"), (8, rows[8][1]), (8, rows[8][1]), (205, "a\0b\r\n<M")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, piece string").repartition(5)
    want = Counter((i, *plain_infill(i, t)) for i, t in rows)
    assert Counter(map(tuple, infilling.infilled_texts(docs, piece_chars=7).collect())) == want
    want = Counter((i, *plain_infill(i, t)[:-1], sha(plain_infill(i, t)[-1]), sha(t or "")) for i, t in rows)
    for chars in (7, infilling.PIECE_CHARS):
        assert Counter(map(tuple, infilling.infill_digests(docs, piece_chars=chars).collect())) == want
    assert {f for _, f, *_ in want} == {"plain", "psm", "spm"}


def plain_counts(text):
    text = text or ""
    words = re.findall(SPACES, text)
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    again = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
    lines, seen, copies = text.split("\n"), set(), 0
    for line in lines:
        copies += bool(re.search(SPACES, line)) and line in seen
        seen.add(line)
    failed = len(words) < 10 or 100 * len(again) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(again), failed, len(lines)


ODD_TEXTS = [None, "", "\n", "\n\n a\n a\n\n", "a b c d e " * 9, "ab | <c> é漢\x0b x #1\n", "one\r\none\r\none", "\0 b\n\0 b", "w" * 70_000 + "\n" + "w" * 70_000,
             "a b c d e f g h i j k l m n o p a b c d e", "line\n" * 3000]


def test_counts_equal_plain_ones(spark, data_root):
    texts = ODD_TEXTS + [r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id bigint, text string, n_words int")
    model = boilerplate.Model(np.zeros(0), np.zeros((2, 2)))
    found = {r.doc_id: r for r in boilerplate.rate(docs, model).collect()}
    for i, text in enumerate(texts):
        r = found[i]
        own = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed, len(r.content_lines))
        assert own == plain_counts(text), text
        assert r.kept == (not r.base_failed) and all(r.content_lines)


def test_path_is_the_best_of_all():
    rng = np.random.default_rng(4)
    lengths = [3, 0, 7, 1, 5]
    first = np.concatenate([[0], np.cumsum(lengths)])
    for _ in range(30):
        score, steps = rng.normal(size=first[-1]), rng.normal(size=(2, 2))
        found = boilerplate.viterbi(score, first, steps)
        for a, b in zip(first, first[1:]):
            paths = itertools.product((0, 1), repeat=b - a)
            best = max(paths, key=lambda p: sum(score[a:b][np.array(p, bool)]) + sum(steps[x, y] for x, y in zip(p, p[1:])))
            assert found[a:b].astype(int).tolist() == list(best)


def test_field_learns_likeliest_weights():
    """On lines without influence on each other the fitted field gives the observed shares."""
    rng = np.random.default_rng(1)
    odd = rng.random(20_000) < 0.5
    content = rng.random(20_000) < np.where(odd, 0.9, 0.3)
    model = boilerplate.fit(np.stack([np.ones(20_000, bool), odd], 1), content, boilerplate.Settings(steps=600, l2=0))
    # Chances of the middle line of three, summed over its neighbours of either kind.
    score = {k: [0, model.weights[0] + k * model.weights[1]] for k in (0, 1)}
    for kind, share in ((0, 0.3), (1, 0.9)):
        weight = [0.0, 0.0]
        for a, x, b, y, c in itertools.product((0, 1), repeat=5):
            for b2 in (0, 1):
                weight[b2] += b * 0.5 * math.exp(score[x][a] + score[kind][b2] + score[y][c] + model.steps[a, b2] + model.steps[b2, c])
        assert weight[1] / sum(weight) == pytest.approx(share, abs=0.03)


def test_held_out_documents_are_rated_as_by_people(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet") for name in ("documents", "labels"))
    marks = labels.selectExpr("doc_id", "quality as label")
    rated = boilerplate.rate(docs, boilerplate.train(docs, marks.where("doc_id % 3 > 0")))
    rows = rated.where("doc_id % 3 = 0 and not base_failed").join(marks, "doc_id").collect()
    assert np.mean([r.kept for r in rows if r.label == 1]) > 0.95
    assert np.mean([r.kept for r in rows if r.label == 0]) < 0.2


def test_lines_of_two_kinds_in_one_text(spark, data_root):
    """Made for the test: the lines of a good text followed by those of a poor one."""
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet") for name in ("documents", "labels"))
    texts = docs.join(labels, "doc_id").where("size(split(text, '\n')) > 5").orderBy("doc_id")
    good = texts.where("quality = 1").first().text.split("\n")
    poor = texts.where("quality = 0 and contains(text, '%%%')").first().text.split("\n")
    mixed = spark.createDataFrame([(1, "\n".join(good + poor))], "doc_id bigint, text string")
    lines = boilerplate.rate(mixed, boilerplate.train(docs, labels.selectExpr("doc_id", "quality as label"))).first().content_lines
    assert np.mean(np.array(lines) == [True] * len(good) + [False] * len(poor)) > 0.9


def plain_codes(vectors, parts=8, entries=16, rounds=6):
    kept = sorted((i, [math.floor(4096 * x) for x in v]) for i, v in vectors if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    part = [[v[p * width:(p + 1) * width] for _, v in kept] for p in range(parts)]
    books = [rows[:entries] for rows in part]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            groups = {}
            for x in part[p]:
                groups.setdefault(nearest(x, books[p])[1], []).append(x)
            books[p] = [[sum(c) // len(c) for c in zip(*groups[i])] if i in groups else e for i, e in enumerate(books[p])]
    found = {}
    for k, (i, _) in enumerate(kept):
        near = [nearest(part[p][k], books[p]) for p in range(parts)]
        found[i] = ([e for _, e in near], sum(d for d, _ in near))
    return found, books


@pytest.mark.parametrize("count", [5, 300])
def test_codes_equal_those_of_a_full_search(spark, count):
    rng = np.random.default_rng(count)
    # Coarse values, so that equal distances and equal vectors are common.
    vectors = [(i, (rng.integers(-3, 4, 24) / 2048 - 1e-5).tolist()) for i in rng.permutation(count).tolist()]
    vectors += [(1000, None), (1001, [float("nan")] * 24), (1002, [None] + [0.0] * 23), (1003, [float("inf")] + [0.0] * 23)]
    table = spark.createDataFrame([(i, v, None if i % 4 == 0 else i % 4, 9) for i, v in vectors],
                                  "vec_id bigint, embedding array<double>, label int, error int").repartition(4)
    codes, books = vector_codes.compress_vectors(table)
    want, want_books = plain_codes(vectors)
    assert books.tolist() == want_books
    rows = vector_codes.with_label_error(codes).collect()
    assert {r.vec_id: (r.codes, r.error) for r in rows} == want
    errors = Counter()
    for r in rows:
        errors[r.label] += r.error
    assert all(r.label_error == errors[r.label] for r in rows)


def test_vectors_of_odd_lengths(spark):
    table = spark.createDataFrame([(1, [1.0], 1), (2, [], 1), (None, [1.0, 0.0, 0.0], None), (2, [], 1)], "vec_id bigint, embedding array<float>, label int")
    codes, _ = vector_codes.compress_vectors(table)
    assert sorted((r.vec_id or 0, r.error) for r in codes.collect()) == [(0, 0), (1, 0), (2, 0), (2, 0)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert infilling.infill_digests(docs).count() == infilling.infilled_texts(docs).count() == 0
    assert boilerplate.rate(docs, boilerplate.train(docs, docs.selectExpr("doc_id", "1 as label"))).count() == 0
    codes, books = vector_codes.compress_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int"))
    assert vector_codes.with_label_error(codes).count() == 0 and books.size == 0


def test_words_of_equal_hash_are_equal():
    # Two words whose letters follow the Thue-Morse sequence and its opposite fool hashes that are sums of powers.
    bits = [bin(i).count("1") % 2 for i in range(1024)]
    texts = ["".join("ab"[b] for b in bits), "".join("ba"[b] for b in bits), "ab", "ab\0", "AB", "abababab", "abababab\0", "x" * 256, "x" * 257]
    raw = " ".join(texts).encode()
    data = np.frombuffer(raw, np.uint8)
    words = find_words(data, np.array([0, len(data)]))
    assert len(set(hash_words(data, words).tolist())) == len(texts) - 1
    assert len(set(hash_words(data, words, lower=False).tolist())) == len(texts)

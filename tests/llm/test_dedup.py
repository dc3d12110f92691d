"""Line dedup, near duplicates of texts and vectors, and components, against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np

from farelink.llm import line_dedup, near_duplicates, near_vectors
from farelink.llm.components import component_ids

DOCS = "doc_id bigint, text string, n_lines string, component_id string"


def components(nodes, links) -> dict:
    """Smallest node reachable, by union-find."""
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def test_components_of_paths_stars_and_loops(spark):
    draw = random.Random(6)
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(200, 200)] + [
        (draw.randrange(300, 400), draw.randrange(300, 400)) for _ in range(70)]
    found = {r.node: r.component_id for r in component_ids(spark.createDataFrame(edges, "u bigint, v bigint")).collect()}
    assert found == components({n for e in edges for n in e}, edges)
    assert component_ids(spark.createDataFrame([], "u bigint, v bigint")).count() == 0


def plain_lines(rows: list[tuple]) -> dict:
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line).strip(" \t\n\x0b\f\r")

    first, out = {}, {}
    for i, text in sorted(rows):
        for line in (text or "").split("\n"):
            first.setdefault(key(line), i)
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or first[key(x)] == i]
        out[i] = len(lines), len(lines) - len(kept), "\n".join(kept)
    return out


def test_repeated_lines_go(spark):
    """Made-up lines: one stands in most documents, others differ in case, ends or length only."""
    draw = random.Random(8)
    lines = ["a line that nearly all share", " A LINE that nearly all share\t", "short", "", "ÄÖÜ äöü line", "äöü äöü line", *(f"line number {i}" for i in range(90))]
    rows = [(i, "\n".join(draw.choice(lines[:6] if draw.random() < 0.3 else lines) for _ in range(draw.choice([1, 5, 200])))) for i in range(300)]
    rows += [(900, None), (901, ""), (902, "\n"), (903, rows[0][1])]
    docs = spark.createDataFrame([(i, t, "old", "x") for i, t in rows] + [(None, lines[0], None, None)], DOCS)
    found = line_dedup.drop_repeated_lines(docs)
    assert found.columns == ["doc_id", "text", "component_id", "n_lines", "n_dropped"]
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in found.collect()}
    assert got.pop(None) == (1, 0, lines[0])
    assert got == plain_lines(rows)
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def plain_groups(rows: list[tuple], words: int, percent: int) -> dict:
    sets = {}
    for i, text in rows:
        found = (text or "").encode().lower().split()
        n = min(words, len(found))
        sets[i] = {tuple(found[k:k + n]) for k in range(len(found) - n + 1)} if n else set()
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    return {i: (len(sets[i]), c, c == i) for i, c in components(sets, links).items()}


def test_near_copies_form_the_exact_groups(spark, monkeypatch):
    """Made-up copies of one text with zero to four words changed: many pairs lie close to the threshold."""
    draw = random.Random(4)
    rows = []
    for i in range(250):
        words = [f"w{k}" for k in range(60)]
        for _ in range(draw.randint(0, 4)):
            words[draw.randrange(60)] = f"x{draw.randrange(500)}"
        rows.append((i * 7 % 1009, " ".join(words)))
    rows += [(2000, None), (2001, ""), (2002, "a b"), (2003, "A  b"), (2004, "a b c"), (2005, " \n ")]
    docs = spark.createDataFrame([(i, t, "x", "old") for i, t in rows], DOCS)
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 100)
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 20_000)
    found = near_duplicates.near_duplicate_groups(docs, 4)
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == plain_groups(rows, 4, 80)
    nobody = near_duplicates.near_duplicate_groups(spark.createDataFrame([(None, "a b", "", ""), (None, "a b", "", "")], DOCS))
    assert [tuple(r) for r in nobody.collect()] == [(None, 1, None, True)] * 2
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_texts_with_one_footer_stay_apart(spark):
    """Made-up texts that share a third of their words in one footer, among them two near copies."""
    draw = random.Random(2)
    footer = [f"f{k}" for k in range(47)]
    rows = [(i, " ".join([f"w{draw.randrange(10**6)}" for _ in range(100)] + footer)) for i in range(3000)]
    rows.append((5000, rows[7][1].replace("f3 ", "g3 ")))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    leaders = near_duplicates.signatures(docs).select("doc_id", "bands")
    groups = component_ids(near_duplicates.bucket_meetings(leaders)).groupBy("component_id").count().collect()
    assert sum(r["count"] ** 2 for r in groups) < 3000**2 / 50
    found = near_duplicates.near_duplicate_groups(docs).where("not kept").collect()
    assert [(r.doc_id, r.component_id) for r in found] == [(5000, 7)]


def test_near_copies_of_one_text_meet_a_few_times_each(spark):
    """Made-up copies of one text, each with one word changed."""
    words = [f"w{k}" for k in range(200)]
    rows = [(i, " ".join([*words[:i], "other", *words[i + 1:]])) for i in range(200)]
    leaders = near_duplicates.signatures(spark.createDataFrame(rows, "doc_id bigint, text string")).select("doc_id", "bands")
    meetings = near_duplicates.bucket_meetings(leaders)
    assert meetings.count() < 2 * len(rows)
    assert [r["count"] for r in component_ids(meetings).groupBy("component_id").count().collect()] == [len(rows)]


def test_near_vectors_match_all_pairs(spark, monkeypatch):
    """A hot direction in blocks, pairs just above the threshold (recall), and vectors that can't be linked."""
    rng = np.random.default_rng(5)

    def beside(u, cosine):
        r = rng.standard_normal(64)
        r -= r @ u * u
        return cosine * u + np.sqrt(1 - cosine**2) * r / np.linalg.norm(r)

    units = rng.standard_normal((101, 64))
    units /= np.linalg.norm(units, axis=1)[:, None]
    vectors = [v for u in units[:100] for v in (u, beside(u, 0.932))]
    hot = [beside(units[100], 0.99) * 3 for _ in range(150)]
    bad = [None, [], [0.0] * 64, [float("nan")] * 64, [None] * 64, [float("inf")] * 64]
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(vectors + hot)] + [(1000 + i, v, 1) for i, v in enumerate(bad)]
    rows += [(2000, rows[0][1], 2), (2001, rows[0][1], None)]
    # Equal vectors, linked to each other and, with their class, to the hot direction or to nothing.
    rows += [(3000 + i, rows[200][1], 1) for i in range(30)] + [(3100 + i, [1.0] + [0.0] * 63, 1) for i in range(3)]
    monkeypatch.setattr(near_vectors, "BLOCK_VECTORS", 40)
    found = {r.vec_id: tuple(r)[1:] for r in near_vectors.near_vector_groups(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()}
    assert len(found) == len(rows)
    assert all(found[i] == (179, 200, i == 200) for i in (*range(200, 350), *range(3000, 3030)))
    assert all(found[i] == (2, 3100, i == 3100) for i in range(3100, 3103))
    assert all(found[r[0]] == (0, r[0], True) for r in rows[350:358])
    pairs = [found[i][0] == found[i + 1][0] == 1 and found[i + 1][1] == i for i in range(0, 200, 2)]
    assert np.mean(pairs) >= 0.95


def test_larger_tables_have_narrower_caps():
    """Unrelated vectors meet ever more rarely as caps narrow, vectors just close enough still do."""
    rng = np.random.default_rng(9)
    units, others = (x / np.linalg.norm(x, axis=1)[:, None] for x in rng.standard_normal((2, 1000, 64)))
    others -= (others * units).sum(1)[:, None] * units
    near = 0.931 * units + np.sqrt(1 - 0.931**2) * others / np.linalg.norm(others, axis=1)[:, None]
    for n, unrelated in ((1000, 0.25), (1_000_000, 0.01)):
        own, close = (near_vectors.caps(x, near_vectors.codewords(n)) for x in (units, near))
        assert np.mean([len(np.intersect1d(a, b)) > 0 for a, b in zip(own, close)]) >= 0.98
        assert np.mean([len(np.intersect1d(a, b)) for a, b in zip(own, own[1:])]) <= unrelated
        assert np.mean([len(a) for a in own]) <= 50

"""Connected components and longest paths on graphs of known shape."""

from __future__ import annotations

from farelink.operators import chains


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "u long, v long")


def test_components_of_a_long_path_a_star_and_a_pair(spark, tmp_path):
    path = [(i + 1, i) if i % 2 else (i, i + 1) for i in range(300)]
    star = [(1000, 1000 + k) for k in range(1, 60)]
    pairs = path + star + [(5000, 5001), (7, 7)]
    got = {r.node: r.component for r in chains.connected_components(_edges(spark, pairs), str(tmp_path)).collect()}
    assert all(got[n] == 0 for n in range(301))
    assert all(got[1000 + k] == 1000 for k in range(60))
    assert got[5000] == got[5001] == 5000
    assert 7 not in got or got[7] == 0


def test_longest_path_depths(spark, tmp_path):
    nodes = spark.createDataFrame([(n,) for n in range(8)], "node long")
    # 0 -> 1 -> 2 -> 3, 0 -> 3, 4 -> 3, 5 alone, 6 -> 7
    arcs = _edges(spark, [(0, 1), (1, 2), (2, 3), (0, 3), (4, 3), (6, 7)])
    got = {r.node: r.depth for r in chains.longest_path_depths(nodes, arcs, str(tmp_path)).collect()}
    assert got == {0: 1, 1: 2, 2: 3, 3: 4, 4: 1, 5: 1, 6: 1, 7: 2}

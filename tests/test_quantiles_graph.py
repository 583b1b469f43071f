"""Exact medians against numpy, and graph searches on small made-up graphs."""

from __future__ import annotations

import random
import statistics

import pytest

from fleetlake.operators.graph import shortest_loops, strong_components, transitive_closure
from fleetlake.operators import lineage
from fleetlake.operators.quantiles import exact_median


def test_exact_median_matches_brute_force(spark):
    rng = random.Random(5)
    rows = [("hot", float(rng.randrange(0, 500))) for _ in range(4000)]
    rows += [("even", v) for v in (1.0, 2.0, 10.0, 20.0)]
    rows += [("one", 7.0), ("ties", 3.0), ("ties", 3.0), ("ties", 3.0), ("nulls", None)]
    df = spark.createDataFrame(rows, "g STRING, v DOUBLE")
    want = {}
    for g, v in rows:
        if v is not None:
            want.setdefault(g, []).append(v)
    want = {g: statistics.median(vs) for g, vs in want.items()}
    for accuracy in (10_000, 3):
        got = {r["g"]: r["median"] for r in exact_median(df, ["g"], "v", accuracy=accuracy).collect()}
        assert got == want


def edges(spark, pairs):
    return spark.createDataFrame(pairs, "src STRING, dst STRING")


def test_closure_on_diamond_and_loop(spark):
    e = edges(spark, [("a", "b"), ("a", "c"), ("b", "d"), ("c", "d"), ("d", "e"),
                      ("x", "y"), ("y", "z"), ("z", "x"), ("a", "b")])
    got = {(r["src"], r["dst"]): r["distance"] for r in transitive_closure(e).collect()}
    assert got[("a", "d")] == 2 and got[("a", "e")] == 3
    assert got[("x", "x")] == 3 and got[("y", "x")] == 2
    assert ("a", "a") not in got


def test_lineage_searches(spark):
    rows = [("src", None, "mid", None), ("mid", "c1", "out", "c2"), ("out", None, "mid", None),
            ("other", "k", "out", "c2"), ("src", "c0", "mid", "c1")]
    e = spark.createDataFrame(rows, "src_table STRING, src_column STRING, dst_table STRING, "
                                    "dst_column STRING")
    up = {r["table_name"]: r["distance"] for r in lineage.upstream(e, "out").collect()}
    assert up == {"mid": 1, "other": 1, "src": 2, "out": 2}
    down = {r["table_name"]: r["distance"] for r in lineage.downstream(e, "src").collect()}
    assert down == {"mid": 1, "out": 2}
    assert lineage.downstream(e, "unknown").count() == 0
    cols = {(r["table_name"], r["column_name"]): r["distance"]
            for r in lineage.column_upstream(e, "out", "c2").collect()}
    assert cols == {("mid", "c1"): 1, ("other", "k"): 1, ("src", "c0"): 2}
    loops = {r["table_name"]: r["shortest_loop"] for r in lineage.cycles(e).collect()}
    assert loops == {"mid": 2, "out": 2}


def plain_distances(pairs):
    """The fewest steps between all nodes, one start at a time."""
    following = {}
    for a, b in pairs:
        following.setdefault(a, set()).add(b)
    found = {}
    for start in following:
        near, step = {start}, 0
        while near:
            step += 1
            near = {b for a in near for b in following.get(a, ()) if (start, b) not in found}
            found |= {(start, b): step for b in near}
    return found


@pytest.mark.parametrize("nodes,count", [(12, 12), (25, 30), (30, 60), (5, 0)])
def test_components_and_loops_of_random_graphs(spark, nodes, count):
    rng = random.Random(count)
    pairs = [(f"n{rng.randrange(nodes)}", f"n{rng.randrange(nodes)}") for _ in range(count)]
    pairs += [("self", "self"), ("n1", "x1"), ("x1", "x2"), ("x2", "x3"), ("x3", "x1")] if count else []
    far = plain_distances(pairs)
    want = {a: min(b for b in {a, *(y for x, y in far if x == a)} if (b, a) in far and (a, b) in far)
            for a, b in far if a == b}
    graph = edges(spark, pairs)
    assert {r["node"]: r["component"] for r in strong_components(graph).collect()} == want
    assert {r["node"]: r["distance"] for r in shortest_loops(graph).collect()} == {a: far[a, a] for a in want}

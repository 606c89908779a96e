"""Graph jobs against plain searches. The random graphs are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from rivulet.operators import graph


@pytest.fixture(scope="module")
def edges():
    """A hub that touches most nodes, random links, loops, and two kinds between some nodes."""
    rng = random.Random(4)
    found = {("hub", f"n{i}", "tag") for i in range(40)} | {(f"n{rng.randrange(50)}", f"n{rng.randrange(50)}", "link") for _ in range(160)}
    return sorted(found | {("n1", "n1", "link"), ("n3", "hub", "link"), ("lone", "lone", "link")})


def near(edges):
    out = defaultdict(set)
    for s, t, _ in edges:
        out[s].add(t)
        out[t].add(s)
    return out


def test_local_graphs_equal_one_search_per_page(spark, edges):
    table = spark.createDataFrame(edges, "source string, target string, kind string")
    pages = [f"n{i}" for i in range(0, 50, 2)] + ["hub", "lone", "nowhere"]
    got = [tuple(r) for r in graph.local_graphs(table, spark.createDataFrame([(p,) for p in pages], "page string")).collect()]
    around = near(edges)
    wanted = {(p, *e) for p in pages for e in edges if {e[0], e[1]} <= around[p] | {p}}
    assert len(got) == len(set(got)) and set(got) == wanted


def test_neighbourhoods_keep_the_least_hops(spark, edges):
    table, around = spark.createDataFrame(edges, "source string, target string, kind string"), near(edges)
    got = {(r["seed"], r["node"]): r["hops"] for r in graph.neighbourhoods(table, spark.createDataFrame([("n1",), ("lone",)], "node string"), 2).collect()}
    for seed in ("n1", "lone"):
        hops, last = {seed: 0}, {seed}
        for hop in (1, 2):
            last = {b for a in last for b in around[a]} - hops.keys()
            hops |= dict.fromkeys(last, hop)
        assert {n: h for (s, n), h in got.items() if s == seed} == hops


def test_importance_meets_its_equation(spark, edges):
    nodes = sorted({n for e in edges for n in e[:2]} | {"unlinked"})
    links = {(s, t) for s, t, _ in edges if s != t}
    got = {r["slug"]: r["score"] for r in graph.importance(spark.createDataFrame(sorted(links), "source string, target string"),
                                                           spark.createDataFrame([(n,) for n in nodes], "slug string")).collect()}
    out = defaultdict(list)
    for s, t in links:
        out[s].append(t)
    assert got.keys() == set(nodes) and sum(got.values()) == pytest.approx(1)
    even = (0.15 + 0.85 * sum(got[n] for n in nodes if not out[n])) / len(nodes)
    for n in nodes:
        assert got[n] == pytest.approx(even + 0.85 * sum(got[s] / len(out[s]) for s in out if n in out[s]), rel=5e-4)

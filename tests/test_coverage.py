"""Sites for new stations against a plain greedy choice. Positions and drop lines are made up for the tests."""

from __future__ import annotations

import json
import math
import random
from rivulet.operators.coverage import EARTH_RADIUS, choose_sites


def metres(a, b):
    (la, lo), (lb, lp) = [[math.radians(v) for v in p] for p in (a, b)]
    h = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lo - lp) / 2) ** 2
    return 2 * EARTH_RADIUS * math.asin(math.sqrt(min(1.0, h)))


def greedy(places, most, reach):
    left = {k: d for k, (_, d) in places.items() if d}
    out = []
    while left and len(out) < most:
        gains = {k: sum(d for o, d in left.items() if metres(p, places[o][0]) <= reach) for k, (p, _) in places.items()}
        best = min(gains, key=lambda k: (-gains[k], k))
        out.append((len(out) + 1, best, *places[best][0], gains[best]))
        left = {o: d for o, d in left.items() if metres(places[best][0], places[o][0]) > reach}
    return out


def test_sites_equal_a_plain_greedy_choice(spark):
    rng = random.Random(4)
    spots = [(40.4 + rng.randrange(60) / 5000, -3.7 + rng.randrange(60) / 5000) for _ in range(120)]
    spots += spots[:20] + [(0.001, 179.9995), (0.001, -179.9995), (89.9999, 10.0), (89.9999, -170.0)]
    places = {str(i): (p, rng.choice([0, 0, 1, 2, 9])) for i, p in enumerate(spots)}
    rows = [(k, *p, d) for k, (p, d) in places.items()] + [("none", None, None, 50)]
    table = spark.createDataFrame(rows, "id string, lat double, lon double, demand long")
    for most in (5, 500):
        assert [tuple(r) for r in choose_sites(table, most).orderBy("rank").collect()] == greedy(places, most, 300.0)
    assert choose_sites(table.limit(0)).count() == choose_sites(table.filter("demand = 0")).count() == 0

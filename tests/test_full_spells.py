"""Spells without free docks against a day-by-day walk over the silver rows."""

from __future__ import annotations

import datetime as dt

from rivulet.plans import station


def test_full_spells_match_a_walk(spark, sf_small):
    full = {(r["id"], r["extraction_date"]): r["barrio"] for r in station.silver_frame(spark, sf_small).collect()
            if r["id"] is not None and r["slots_libres"] == 0}
    day, expected = dt.timedelta(days=1), set()
    for key, first in full:
        if (key, first - day) not in full:
            last = first
            while (key, last + day) in full:
                last += day
            expected.add((key, first, last, (last - first).days + 1, full[key, last]))
    assert expected and {tuple(r) for r in station.station_full_spells(spark, sf_small).collect()} == expected

"""Jobs over the station history. Drop lines and bronze rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random
import unicodedata
from rivulet.plans import station
from rivulet.sources import drops


def test_numbers_stay_as_written(spark):
    texts = {'{"id": 3.90, "barrio": "1e3 -0", "estado": 1e3, "slots_libres": -0}': ("3.90", "1e3 -0", "1e3", "-0"),
             '{"id":"a\\"1.0","barrio":1.50,"estado":null,"slots_libres":12345678901234567890.10}': ('a"1.0', "1.50", None, "12345678901234567890.10"),
             '{"id": 7, "slots_libres": 2.5}': ("7", None, None, "2.5")}
    lines = [("f.json", n, t) for n, t in enumerate([*texts, '{"id": 01.0}', '{"id": 1.0.0}', '{"id": 1.0 2}'])]
    parsed = drops.parse_lines(spark.createDataFrame(lines, "file_name string, line_no int, line string"), keep=("line_no",)).orderBy("line_no").collect()
    assert [tuple(r)[1:] for r in parsed] == list(texts.values())

"""Drop parsing, validation, dedup, layers and the batch job on small hand-made drops.

All drop lines below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from rivulet.context import RunContext
from rivulet.operators.quality import with_reasons
from rivulet.plans import station
from rivulet.sources import drops

CTX = RunContext(dt.datetime(2025, 11, 10, 8, 0, tzinfo=dt.timezone.utc), "batch_20251110080000_00000000",
                 dt.date(2025, 11, 10))
ARRIVED = dt.datetime(2025, 11, 10, 1, 0)

# An edge-case drop: duplicates, bad statuses, dirty counts, a missing district,
# a truncated object and an array line.
EDGE_DROP = [
    '{"id":"1","barrio":"A","estado":"libre","slots_libres":10}',
    '{"id":"1","barrio":"A","estado":"ocupado","slots_libres":20}',
    '{"id":"1","barrio":"A","estado":"invalido","slots_libres":30}',
    '{"id":"2","barrio":"A","estado":"libre","slots_libres":0}',
    '{"id":"3","barrio":"A","estado":"libre","slots_libres":3.9}',
    '{"id":"4","barrio":"B","estado":"libre","slots_libres":"7"}',
    '{"id":"5","barrio":"B","estado":"Libre","slots_libres":-2}',
    '{"id":"6","barrio":"B","estado":"libre","slots_libres":"NaN"}',
    '{"id":"7","barrio":"B"}',
    '{"id":"8","barrio":"B","estado":"libre","slots_libres":"5d"}',
    '{"id":"9","estado":"ocupado","slots_libres":4}',
    '{"id":"10","barrio":',
    '[{"id":"11"},{"id":"12"}]',
]


def line_table(spark, files: dict[str, list[str]], arrived=ARRIVED):
    rows = [(name, i + 1, text, arrived) for name, lines in files.items() for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string, arrived_at timestamp")


def scratch(spark) -> str:
    return tempfile.mkdtemp(prefix="rivulet-test-")


def test_edge_drop_outcomes(spark):
    lines = line_table(spark, {"estaciones_20251109.json": EDGE_DROP})
    checked = with_reasons(drops.parse_drops(lines, CTX))
    reasons = {r["line_no"]: r["_quarantine_reason"] for r in checked.collect()}
    assert reasons[7] == "estado_invalido;slots_negativo"
    assert reasons[8] == "slots_no_numerico"
    assert reasons[9] == "estado_invalido;slots_no_numerico"
    assert reasons[10] == "slots_no_numerico"
    assert reasons[5] == "" and reasons[6] == ""
    assert drops.corrupt_lines(lines).count() == 2
    silver = {r["id"]: r for r in station.silver_of(checked).collect()}
    assert sorted(silver) == ["1", "2", "3", "4", "9"]
    assert silver["1"]["slots_libres"] == 20 and silver["3"]["slots_libres"] == 3
    gold = {r["barrio"]: r["disponibilidad_media"] for r in station.gold_of(station.silver_of(checked)).collect()}
    assert gold == {"A": 7.67, "B": 7.0}
    counts = {r["estado"]: (r["count"], r["rank"]) for r in station.status_counts_of(station.silver_of(checked)).collect()}
    assert counts == {"libre": (3, 1), "ocupado": (2, 2)}


@pytest.mark.parametrize("text,value,reason", [
    ('"1e3"', 1000, ""), ("3.9", 3, ""), ('" 12"', None, "slots_no_numerico"), ('"12 "', None, "slots_no_numerico"),
    ('"NaN"', None, "slots_no_numerico"), ('"inf"', None, "slots_no_numerico"), ('"0x1p3"', None, "slots_no_numerico"),
    ("true", None, "slots_no_numerico"), ('"-0"', 0, ""), ("-0.5", 0, "slots_negativo"),
    ('"99999999999999999999"', None, "slots_no_numerico"), ('"-9223372036854775808"', -9223372036854775808, "slots_negativo"),
    ('"+7"', 7, ""), ('""', None, "slots_no_numerico"), ("null", None, "slots_no_numerico"),
])
def test_count_rules(spark, text, value, reason):
    lines = line_table(spark, {"estaciones_20251109.json": ['{"id":"1","estado":"libre","slots_libres":%s}' % text]})
    row = with_reasons(drops.parse_drops(lines, CTX)).first()
    assert row["slots_value"] == value
    assert row["_quarantine_reason"] == reason


@pytest.mark.parametrize("line,ok", [
    ('{"id":"1"}', True), ('  {"id": "1"}  ', True), ('{}', True), ('{"id":"1"} junk', False),
    ('{"id":"1"}{"id":"2"}', False), ("{'id':'1'}", False), ('{"slots_libres":NaN}', False),
    ('[{"id":"1"}]', False), ('"x"', False), ("42", False), ("null", False), ('{"id":"1",', False),
])
def test_object_lines(spark, line, ok):
    lines = line_table(spark, {"estaciones_20251109.json": [line]})
    assert drops.parse_lines(lines).count() == (1 if ok else 0)
    assert drops.corrupt_lines(lines).count() == (0 if ok else 1)


def test_blank_lines_are_neither_parsed_nor_corrupt(spark):
    lines = line_table(spark, {"estaciones_20251109.json": ["", "   ", "\t"]})
    assert drops.parse_lines(lines).count() == 0 and drops.corrupt_lines(lines).count() == 0


@pytest.mark.parametrize("name,expected", [
    ("estaciones_20251109.json", dt.date(2025, 11, 9)), ("x_estaciones_20250102_v2.json", dt.date(2025, 1, 2)),
    ("estaciones_20251340_n.json", dt.date(2025, 11, 10)), ("estaciones_20250931.json", dt.date(2025, 11, 10)),
    ("export_n.json", dt.date(2025, 11, 10)),
])
def test_extraction_dates(spark, name, expected):
    lines = line_table(spark, {name: ['{"id":"1"}']})
    assert drops.file_extraction_dates(lines, CTX.run_date).first()["extraction_date"] == expected


def test_silver_does_not_depend_on_partitioning(spark, sf_small):
    lines = station.read_lines(spark, sf_small)
    one = station.silver_of(station.checked(station.parsed(lines.repartition(1))))
    many = station.silver_of(station.checked(station.parsed(lines.repartition(7, "line_no"))))
    assert sorted(map(tuple, one.collect()), key=repr) == sorted(map(tuple, many.collect()), key=repr)

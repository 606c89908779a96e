"""Results on inputs that are easy to get wrong. All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rivulet.functions.numbers import truncated_long
from rivulet.operators import notes as nt
from rivulet.operators.hierarchy import natural_key
from rivulet.operators.links import alias_table
from rivulet.sources import drops


def lines_of(spark, *texts):
    return spark.createDataFrame([("estaciones_20250901.json", i, t, dt.datetime(2025, 9, 1)) for i, t in enumerate(texts)],
                                 "file_name string, line_no long, line string, arrived_at timestamp")


def notes_of(spark, *texts):
    rows = [(f"n{i}.md", t, dt.datetime(2025, 1, 1)) for i, t in enumerate(texts)]
    return nt.notes_frame(spark.createDataFrame(rows, "path string, raw string, mtime timestamp"))


def test_exponent_literals_truncate_exactly(spark):
    cases = {"9.9999999999999999999e0": 9, "12.5e1": 125, "-1.99e0": -1, "5e-1": 0, "1e3": 1000, "1e400": None,
             "0e999999999999": 0, "3.9": 3, "9223372036854775807": 9223372036854775807, "9223372036854775808": None, "5d": None}
    rows = spark.createDataFrame([(k,) for k in cases], "t string").select("t", truncated_long(F.col("t"))).collect()
    assert {r[0]: r[1] for r in rows} == cases


def test_long_numbers_sort_by_value(spark):
    names = ["nota 5", "nota 1234567890123456789012345", "nota 10", "nota 007"]
    rows = spark.createDataFrame([(n,) for n in names], "n string").orderBy(natural_key(F.col("n"))).collect()
    assert [r[0] for r in rows] == ["nota 5", "nota 007", "nota 10", "nota 1234567890123456789012345"]


def test_end_of_a_broken_array_is_corrupt(spark):
    lines = lines_of(spark, '{"id":"1"}', '{"id":"1"},{"id":"2"}]', '{"id":"1"},{"id":"2"}')
    assert [r.line_no for r in drops.corrupt_lines(lines).orderBy("line_no").collect()] == [1, 2]
    assert drops.parse_lines(lines, ("id",)).count() == 1


def test_fields_that_differ_in_case_or_hold_a_dot(spark):
    table = drops.union_by_field_name(lines_of(spark, '{"barrio":"a","Barrio":"b","pos.lat":"1"}'))
    assert dict(zip(table.columns, table.first())) == {
        "file_name": "estaciones_20250901.json", "line_no": 0, "barrio": "a", "Barrio": "b", "pos.lat": "1"}


def test_plain_text_keeps_what_is_text(spark):
    notes = notes_of(spark, "x < 5.\n\nsegundo parrafo\n\n> cita", "usa `slots_libres` y **negrita** _aqui_ <b>ya</b>")
    text = [r.content for r in nt.plain_text(notes).orderBy("path").collect()]
    assert text == ["x < 5. segundo parrafo > cita", "usa slots_libres y negrita aqui ya"]


def test_excerpt_does_not_cut_numbers(spark):
    notes = notes_of(spark, "El viaje cuesta 3.75 euros. " + "Luego sigue una frase larga " * 10)
    assert nt.excerpt(notes).first().description == "El viaje cuesta 3.75 euros."


def test_yaml_null_is_absent(spark):
    row = notes_of(spark, "---\ntitle: ~\ntags: null\ntag: uno\ndescription: null\n---\nhola").first()
    assert (row.title, row.tags, row.description) == ("n0", ["uno"], None)


def test_relative_alias_of_the_root_page(spark):
    pub = spark.createDataFrame([("index", "/", ["./inicio"], None)],
                                "slug string, simple_slug string, aliases array<string>, permalink string")
    assert alias_table(pub).first().alias_slug == "inicio"

"""Texts, dates and links of single notes. All notes are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rivulet.operators import links, notes


@pytest.fixture(scope="module")
def text_of(spark):
    def text(*bodies: str) -> list[str]:
        df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
        return [r[0] for r in df.orderBy("i").select(F.trim(notes.without_markup(F.col("body")))).collect()]

    return text


def test_code_keeps_its_characters(text_of):
    assert text_of("A `List<String>` and `__init__`, `a[i](x)`", "```py\nx = [[1]]\n**kw\n```\nend", "[see `f(x)`](u) ``a`b``", "one ` tick") == [
        "A List<String> and __init__, a[i](x)", "x = [[1]]\n**kw\n\nend", "see f(x) a`b", "one ` tick"]


def test_markup_goes_and_signs_stay(text_of):
    assert text_of("~5 minutos", "**bold _both_** and ~~old~~", "snake_case_name 2*3*4", "- [x] done\n2. two\n> quoted\n---\n# Title", "<b>x</b> 1 < 2", "") == [
        "~5 minutos", "bold both and old", "snake_case_name 2*3*4", "done\ntwo\n> quoted\n\nTitle", "x 1 < 2", ""]


def test_iso_times(spark):
    utc = lambda *a: dt.datetime(*a)
    cases = {"2024-01-02T10:00+0200": utc(2024, 1, 2, 8), "2024-01-02T10:00:05.123456789Z": utc(2024, 1, 2, 10, 0, 5, 123456), "2024-01-02": utc(2024, 1, 2),
             "2024-01-02 10:00:00 -03:30": utc(2024, 1, 2, 13, 30), "2024-01-02T10:00:00.5+01": utc(2024, 1, 2, 9, 0, 0, 500000), "2024-13-02": None, "soon": None}
    df = spark.createDataFrame([(c,) for c in cases], "t string").select("t", notes.parse_note_time(F.col("t")).alias("at"))
    assert {r["t"]: r["at"] for r in df.collect()} == cases


def test_backlinks_count_notes_and_empty_permalinks_lead_nowhere(spark):
    raw = {"a/index.md": "[[b]]", "a/_index.md": "[[b]]", "b.md": "---\npermalink: \"\"\naliases: [old]\n---\n[[a/index]]"}
    when = dt.datetime(2024, 1, 1)
    files = spark.createDataFrame([(p, r, when) for p, r in raw.items()], "path string, raw string, mtime timestamp")
    pub = notes.notes_frame(files)
    targets = spark.createDataFrame([("a/index.md", "b"), ("a/_index.md", "b"), ("b.md", "a/")], "path string, target string")
    got = sorted((r["slug"], r["source_slug"]) for r in links.backlinks(pub, targets).collect())
    assert got == [("a/index", "b"), ("a/index", "b"), ("b", "a/index"), ("b", "a/index")]
    assert [r["alias_slug"] for r in links.alias_table(pub).collect()] == ["old"]

"""Embeds inside embedded text. The notes are made up for the test."""

from __future__ import annotations

import datetime as dt

from rivulet.plans import site


def test_embeds_are_filled_to_any_depth_and_circles_end(spark, tmp_path):
    notes = {"a.md": "![[b]]", "b.md": "b1 ![[c#Part]] b2 ![[c#Part|again]]\n![[nowhere]]", "c.md": "# Part\nc ![[d]]\n# Other\nno", "d.md": "deep",
             "x.md": "x ![[y]]", "y.md": "y ![[x]] ![[d]]"}
    when = dt.datetime(2024, 1, 1)
    spark.createDataFrame([(p, raw, when) for p, raw in notes.items()], "path string, raw string, mtime timestamp").write.parquet(str(tmp_path / "note_files.parquet"))
    got = {(r["path"], r["pos"]): r["content"] for r in site.embed_resolve(spark, str(tmp_path)).collect()}
    assert got["c.md", 1] == "deep" and got["b.md", 1] == "# Part\nc deep" and got["b.md", 3] is None
    assert got["a.md", 1] == "b1 # Part\nc deep b2 # Part\nc deep\n![[nowhere]]"
    assert got["x.md", 1] == "y ![[x]] deep" and got["y.md", 1] == "x ![[y]]" and len(got) == 8

"""The stored site against a full rebuild. Small corpora are made up for the tests."""

from __future__ import annotations

import datetime as dt

from rivulet.operators import notes
from rivulet.plans import site
from rivulet.plans.site_store import SiteStore, note_pages

WHEN = dt.datetime(2024, 1, 1)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def published(files):
    return notes.published(notes.notes_frame(files))


def test_pages_of_a_note(spark):
    raw = {"a/b/x.md": "---\ntags: [t/u]\naliases: [old]\n---\n", "tags/t.md": "", "a/index.md": "", "d.md": "---\ndraft: true\n---\n", "top.md": None}
    files = spark.createDataFrame([(p, r, WHEN) for p, r in raw.items()], "path string, raw string, mtime timestamp")
    got = {(r["path"], r["kind"], r["page"]) for r in note_pages(published(files)).collect()}
    tags = {(p, "tag", "tags/index") for p in raw if p != "d.md"}
    assert got == tags | {("a/b/x.md", "note", "a/b/x"), ("a/b/x.md", "folder", "a/index"), ("a/b/x.md", "folder", "a/b/index"), ("a/b/x.md", "tag", "tags/t"),
                          ("a/b/x.md", "tag", "tags/t/u"), ("a/b/x.md", "alias", "old"), ("tags/t.md", "tag", "tags/t"), ("a/index.md", "folder", "a/index"),
                          ("top.md", "note", "top")}


def test_events_that_cancel_out_leave_no_trace(spark, tmp_path):
    stored = SiteStore(spark, str(tmp_path / "site"))
    stored.build(spark.createDataFrame([("keep.md", "text", WHEN)], "path string, raw string, mtime timestamp"))
    log = [(1, "add", "new.md", "x", WHEN), (2, "delete", "new.md", None, WHEN), (3, "delete", "unknown.md", None, WHEN), (4, "change", "keep.md", "text", WHEN)]
    done = stored.refresh(spark.createDataFrame(log, "seq long, type string, path string, raw string, changed_at timestamp"))
    assert done.entries.collect() == [] and {r["action"] for r in done.pages.collect()} == {"write"}

"""Corpus operators on small hand-made notes, plus the slug and link pairs the
site's own unit tests use as expected values. All notes here are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rivulet.functions import text as tx
from rivulet.operators import hierarchy, links, notes

# File path -> slug pairs from the site's slug tests.
SLUG_PAIRS = [
    ("content/index.md", "content/index"), ("content/index.html", "content/index"),
    ("content/_index.md", "content/index"), ("/content/index.md", "content/index"),
    ("content/cool.png", "content/cool.png"), ("index.md", "index"), ("test.mp4", "test.mp4"),
    ("note with spaces.md", "note-with-spaces"), ("notes.with.dots.md", "notes.with.dots"),
    ("test/special chars?.md", "test/special-chars"), ("test/special chars #3.md", "test/special-chars-3"),
    ("cool/what about r&d?.md", "cool/what-about-r-and-d"), ("a/b & c.png", "a/b--and--c.png"),
]
# Slug -> simple slug pairs from the site's tests.
SIMPLE_PAIRS = [("index", "/"), ("abc", "abc"), ("abc/index", "abc/"), ("abc/def", "abc/def")]
# Known slugs of the site's link-strategy tests.
ALL_SLUGS = ["a/b/c", "a/b/d", "a/b/index", "e/f", "e/g/h", "index", "a/test.png"]


def values(spark, col_fn, inputs):
    df = spark.createDataFrame([(i,) for i in inputs], "x string")
    return [r[0] for r in df.select(col_fn(F.col("x"))).collect()]


def test_slugs(spark):
    assert values(spark, tx.slugify_path, [p for p, _ in SLUG_PAIRS]) == [s for _, s in SLUG_PAIRS]
    assert values(spark, tx.simple_slug, [p for p, _ in SIMPLE_PAIRS]) == [s for _, s in SIMPLE_PAIRS]


def test_uri_encode(spark):
    assert values(spark, tx.uri_encode, ["a b/ñ?x=1&y#z", "it's (ok)!*~"]) == ["a%20b/%C3%B1?x=1&y#z", "it's%20(ok)!*~"]


def resolve(spark, source, target, strategy):
    df = spark.createDataFrame([("p", source, target)], "path string, slug string, target string")
    known = spark.createDataFrame([(s,) for s in ALL_SLUGS], "slug string")
    return links.resolve_links(df, known, strategy).first()["target"]


# (source, link, canonical target) derived from the site's link-strategy tests.
@pytest.mark.parametrize("strategy,source,link,target", [
    ("shortest", "a/b/c", "d", "a/b/d"), ("shortest", "a/b/c", "h", "e/g/h"),
    ("shortest", "a/b/c", "a/b/index", "a/b/"), ("shortest", "a/b/c", "index", "/"),
    ("shortest", "a/b/c", "test.png", "a/test.png"), ("shortest", "a/b/c", "index.png", "index.png"),
    ("shortest", "index", "d", "a/b/d"), ("absolute", "a/b/c", "e/g/h", "e/g/h"),
    ("absolute", "a/b/index", "a/b", "a/b"), ("absolute", "a/b/c", "index", "/"),
    ("relative", "a/b/c", "d", "a/b/d"), ("relative", "a/b/c", "index", "a/b/"),
    ("relative", "a/b/c", "../../../index", "/"), ("relative", "a/b/c", "../../../e/g/h", "e/g/h"),
    ("relative", "a/b/index", "c", "a/b/c"), ("relative", "a/b/index", "../../e/g/h", "e/g/h"),
    ("relative", "index", "a/b/index", "a/b/"),
])
def test_link_strategies(spark, strategy, source, link, target):
    assert resolve(spark, source, link, strategy) == target


# A made-up note exercising front matter, comments, code and every link form.
NOTE = """---
title: "Mi nota"
tags:
  - Tema/Uno
  - otro tag
aliases: [viejo/n1, ../alias-1]
draft: "true"
date: 2024-03-01
---
# Mi nota
Texto con [[destino#Sección|alias]] y ![[imagen.png]] y [enlace](./otra%20nota.md#ancla).
Visita https://example.org/x?y=1. y [[#local]] #etiqueta #123 #a/b
%% oculto [[escondido]] %%
`[[en código]]`
```
[[en bloque]]
```
## Sub
### Sub
"""


def note_frame(spark, raw=NOTE, path="carpeta/mi nota.md"):
    files = spark.createDataFrame([(path, raw, dt.datetime(2025, 1, 1))], "path string, raw string, mtime timestamp")
    return notes.notes_frame(files)


def test_front_matter(spark):
    n = note_frame(spark).first()
    assert n["title"] == "Mi nota"
    assert n["tags"] == ["Tema/Uno", "otro-tag"]
    assert n["aliases"] == ["viejo/n1", "../alias-1"]
    assert n["is_draft"] is True


def test_note_links(spark):
    rows = notes.note_links(note_frame(spark)).orderBy("pos").collect()
    got = [(r["kind"], r["is_embed"], r["target"], r["anchor"], r["alias"], r["class"]) for r in rows]
    assert got == [
        ("wiki", False, "destino", "Sección", "alias", "internal"),
        ("wiki", True, "imagen.png", None, None, "internal"),
        ("markdown", False, "./otra%20nota.md", "ancla", "enlace", "internal"),
        ("url", False, "https://example.org/x?y=1", None, None, "external"),
        ("wiki", False, "", "local", None, "same-page"),
    ]


def test_note_tags(spark):
    rows = {(r["tag"], r["source"]) for r in notes.note_tags(note_frame(spark)).collect()}
    assert rows == {("Tema/Uno", "frontmatter"), ("otro-tag", "frontmatter"), ("etiqueta", "inline"), ("a/b", "inline")}


def test_outline_anchors(spark):
    rows = notes.outline(note_frame(spark)).orderBy("pos").collect()
    assert [(r["depth"], r["text"], r["anchor"]) for r in rows] == [(0, "Mi nota", "mi-nota"), (1, "Sub", "sub"), (2, "Sub", "sub-1")]


def test_dates_priority(spark):
    d = notes.note_dates(note_frame(spark), None, dt.datetime(2025, 12, 22, 4, tzinfo=dt.timezone.utc)).first()
    assert d["created"] == dt.datetime(2024, 3, 1) and d["modified"] == dt.datetime(2024, 3, 1)
    assert d["published"] == dt.datetime(2024, 3, 1)
    bad = note_frame(spark, "---\ndate: 0\ncreated: ayer\n---\nx")
    d = notes.note_dates(bad, None, dt.datetime(2025, 12, 22, 4, tzinfo=dt.timezone.utc)).first()
    assert d["created"] == dt.datetime(2025, 12, 22, 4) and d["published"] == dt.datetime(2025, 12, 22, 4)


def test_neighbourhood_matches_breadth_first_search(spark):
    edges = [("/", "a", "link"), ("a", "b", "link"), ("b", "c", "link"), ("x", "tags/t", "tag"),
             ("a", "tags/t", "tag"), ("c", "c", "link")]
    df = spark.createDataFrame(edges, "source string, target string, kind string")
    got = {(r["node"], r["hops"]) for r in links.neighbourhood(df, "/", 2).collect()}
    assert got == {("/", 0), ("a", 1), ("b", 2), ("tags/t", 2)}
    alone = {(r["node"], r["hops"]) for r in links.neighbourhood(df, "missing", 2).collect()}
    assert alone == {("missing", 0)}
    everything = {r["node"] for r in links.neighbourhood(df, "/", -1).collect()}
    assert everything == {"/", "a", "b", "c", "x", "tags/t"}


def test_node_degree_counts_self_loop_once(spark):
    df = spark.createDataFrame([("a", "a", "link"), ("a", "b", "link")], "source string, target string, kind string")
    got = {r["node"]: r["degree"] for r in links.node_degree(df).collect()}
    assert got == {"a": 2, "b": 1}


def test_prefixes_and_natural_order(spark):
    assert values(spark, hierarchy.prefixes, ["a/b/c"]) == [["a", "a/b", "a/b/c"]]
    names = spark.createDataFrame([("p", "n", f"nota {i}", False) for i in (10, 2, 1)] + [("p", "m", "Ábaco", False)],
                                  "parent string, node string, name string, is_folder boolean")
    ranked = hierarchy.explorer_order(names.withColumn("node", F.col("name"))).orderBy("rank").collect()
    assert [r["node"] for r in ranked] == ["Ábaco", "nota 1", "nota 2", "nota 10"]


def test_corpus_folder_source(spark, tmp_path):
    from rivulet.sources.corpus import read_corpus_folder
    # A made-up corpus folder with a note, an image, and an ignored folder.
    (tmp_path / "sub dir").mkdir()
    (tmp_path / "private").mkdir()
    (tmp_path / "sub dir" / "nota 1.md").write_text("---\ntitle: Uno\n---\nTexto", encoding="utf-8")
    (tmp_path / "img.png").write_bytes(b"\x89PNG")
    (tmp_path / "private" / "secreto.md").write_text("x", encoding="utf-8")
    rows = {(r["path"], r["raw"]) for r in read_corpus_folder(spark, str(tmp_path)).collect()}
    assert rows == {("sub dir/nota 1.md", "---\ntitle: Uno\n---\nTexto"), ("img.png", None)}
    keyed = notes.notes_frame(read_corpus_folder(spark, str(tmp_path))).select("slug", "title").collect()
    assert [(r["slug"], r["title"]) for r in keyed] == [("sub-dir/nota-1", "Uno")]


def test_publish_modes_and_graph_options(spark):
    # Made-up notes: one draft, one opted in, one plain.
    files = spark.createDataFrame([
        ("a.md", "---\ndraft: true\n---\n[[b]]", dt.datetime(2025, 1, 1)),
        ("b.md", "---\npublish: true\ntags: [t1, t2]\n---\n[[c]]", dt.datetime(2025, 1, 1)),
        ("c.md", "#t3 [[b]]", dt.datetime(2025, 1, 1))], "path string, raw string, mtime timestamp")
    n = notes.notes_frame(files)
    assert sorted(r["path"] for r in notes.published(n).collect()) == ["b.md", "c.md"]
    assert [r["path"] for r in notes.published(n, explicit=True).collect()] == ["b.md"]
    pub = notes.published(n)
    targets = links.resolve_links(links.internal_links(notes.note_links(pub), pub), None, "absolute")
    tags = notes.note_tags(pub)
    all_edges = {(r["source"], r["target"]) for r in links.graph_edges(pub, targets, tags).collect()}
    assert all_edges == {("b", "c"), ("c", "b"), ("b", "tags/t1"), ("b", "tags/t2"), ("c", "tags/t3")}
    no_tags = {(r["source"], r["target"]) for r in links.graph_edges(pub, targets, tags, show_tags=False).collect()}
    assert no_tags == {("b", "c"), ("c", "b")}
    trimmed = {r["target"] for r in links.graph_edges(pub, targets, tags, remove_tags=("t1",)).collect()}
    assert "tags/t1" not in trimmed and "tags/t2" in trimmed


def test_date_order_and_folder_dates(spark):
    # Made-up notes in one folder, one of them the folder's index.
    files = spark.createDataFrame([
        ("f/a.md", "---\nmodified: 2025-01-01\n---\nx", dt.datetime(2025, 1, 1)),
        ("f/b.md", "---\nmodified: 2025-03-01\n---\nx", dt.datetime(2025, 1, 1)),
        ("f/sub/c.md", "---\nmodified: 2025-02-01\n---\nx", dt.datetime(2025, 1, 1)),
        ("g/index.md", "---\nmodified: 2024-06-01\n---\nx", dt.datetime(2025, 1, 1))],
        "path string, raw string, mtime timestamp")
    run = dt.datetime(2025, 12, 22, 4, tzinfo=dt.timezone.utc)
    pub = notes.published(notes.notes_frame(files))
    dates = notes.note_dates(pub, None, run)
    nodes = hierarchy.folder_hierarchy(pub)
    node_dates = pub.select(F.col("slug").alias("node"), "path").join(dates, "path")
    ranked = hierarchy.explorer_order(nodes, by="date", dates=node_dates).filter("parent = 'f'").orderBy("rank")
    assert [r["node"] for r in ranked.collect()] == ["f/sub", "f/b", "f/a"]
    got = {r["folder"]: r["modified"] for r in hierarchy.folder_dates(pub, nodes, dates, run).collect()}
    assert got["f"] == dt.datetime(2025, 3, 1) and got["g"] == dt.datetime(2024, 6, 1)
    assert got["f/sub"] == dt.datetime(2025, 2, 1) and got[""] == dt.datetime(2025, 12, 22, 4)


def test_recent_notes_filter(spark):
    # Made-up notes with distinct modification dates.
    files = spark.createDataFrame([(f"n{i}.md", f"---\nmodified: 2025-01-0{i}\n---\nx", dt.datetime(2025, 1, 1))
                                   for i in range(1, 6)], "path string, raw string, mtime timestamp")
    pub = notes.published(notes.notes_frame(files))
    dates = notes.note_dates(pub, None, dt.datetime(2025, 12, 22, 4, tzinfo=dt.timezone.utc))
    rows = hierarchy.recent_notes(pub, dates, 2, where=F.col("slug") != "n5").collect()
    assert [(r["rank"], r["slug"], r["remaining"]) for r in rows] == [(1, "n4", 2), (2, "n3", 2)]

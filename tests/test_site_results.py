"""Results of the site jobs on small notes made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from rivulet.plans import site

NOTES = {
    "index.md": "---\ntitle: Inicio\n---\nHola [[a/b#Nada]] [[a/b#UNO]]",
    "_index.md": "Otra portada",
    "a/b.md": "---\ntags: [x]\n---\n# Uno\n```\n# no heading\n```\nusa `codigo` #dentro\n## Sub\ntexto ^id1\n# Dos\nfin",
    "a/b/c.md": "![[a/b#Uno]]\n![[a/b#^id1]]\n![[a/b#^otro]]\n[[#Nada]]\n![[a/b]]",
    "a/index.md": "---\ntitle: Carpeta\n---\nx",
    "a/_index.md": "---\ntitle: Zeta\n---\nx",
}
QUERIES = ["hola", " HOLA ", "codi", "nada de esto", "#", "", "#dentro"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("site"))
    when = dt.datetime(2025, 1, 1)
    spark.createDataFrame([(p, t, when) for p, t in NOTES.items()], "path string, raw string, mtime timestamp").write.parquet(f"{root}/note_files.parquet")
    spark.createDataFrame([], "path string, committed_at timestamp, author string").write.parquet(f"{root}/note_history.parquet")
    spark.createDataFrame(list(enumerate(QUERIES)), "query_id long, query string").write.parquet(f"{root}/search_queries.parquet")
    return root


def test_tree_has_one_row_per_node(spark, tables):
    got = {r["node"]: (r["is_folder"], r["name"]) for r in site.folder_hierarchy(spark, tables).collect()}
    assert got == {"a": (True, "Zeta"), "a/b": (True, "b"), "a/b/c": (False, "c")}
    assert site.folder_hierarchy(spark, tables).count() == len(got)
    crumbs = [(r["slug"], r["level"]) for r in site.breadcrumbs(spark, tables).collect()]
    assert len(crumbs) == len(set(crumbs)) and {c for c in crumbs if c[0] == "index"} == {("index", 0)}


def test_embeds_keep_code(spark, tables):
    got = {r["pos"]: (r["kind"], r["content"]) for r in site.embed_resolve(spark, tables).collect()}
    assert got[1] == ("section", "# Uno\n```\n# no heading\n```\nusa `codigo` #dentro\n## Sub\ntexto ^id1")
    assert got[2] == ("block", "texto") and got[3] == ("unresolved", None)
    assert got[5][0] == "document" and got[5][1].endswith("# Dos\nfin") and len(got) == 4


def test_broken_anchors(spark, tables):
    got = {(r["path"], r["pos"], r["target_slug"], r["anchor"]) for r in site.broken_anchors(spark, tables).collect()}
    assert got == {("index.md", 1, "a/b", "Nada"), ("a/b/c.md", 3, "a/b", "^otro"), ("a/b/c.md", 4, "a/b/c", "Nada")}


def test_search_covers_code_and_inline_tags(spark, tables):
    hits = {(r["query_id"], r["slug"], r["field"]) for r in site.search_hits(spark, tables).collect()}
    assert hits == {(0, "index", "content"), (1, "index", "content"), (2, "a/b", "content"), (6, "a/b", "tags")}
    tokens = {(r["token"], r["slug"]) for r in site.search_postings(spark, tables).filter("field = 'tags'").collect()}
    assert tokens == {("x", "a/b"), ("dentro", "a/b")}
    asked = {tuple(r) for r in site.search_demand(spark, tables).collect()}
    assert asked == {("hola", 2, 0), ("codi", 1, 0), ("nada de esto", 1, 1), ("#dentro", 1, 0)}


def test_metadata_jobs_save_no_bodies(spark, tables):
    assert "body" not in site.Corpus(spark, tables, with_body=False).notes.columns
    assert [r["slug"] for r in site.recent_notes(spark, tables).collect()] == ["a/b", "a/b/c", "a/index"]

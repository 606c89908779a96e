"""Corpus queries checked against brute-force Python over their (separately checked)
inputs, on the delivered small tables."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import pytest

from rivulet.plans import site

FOLDERS = ["sf0.01", "odd"]


def tables(folder: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def published_titles(spark, t):
    pub = {r["path"]: r["slug"] for r in site.published_notes(spark, t).collect()}
    fm = {r["path"]: r["title"] for r in site.note_front_matter(spark, t).collect()}
    return {slug: fm[path] for path, slug in pub.items()}, pub


def ranked(scores: dict, k: int = 8):
    return sorted(scores.items(), key=lambda kv: (kv[1], kv[0]))[:k]


@pytest.mark.parametrize("folder", FOLDERS)
def test_title_search_hits(spark, folder):
    t = tables(folder)
    titles, _ = published_titles(spark, t)
    tokens = {slug: title.lower().split() for slug, title in titles.items()}
    want = set()
    for r in site.search_log(spark, t).collect():
        text = r["query"].strip()
        if text.startswith("#"):
            continue
        terms = text.lower().split()
        if not terms:
            continue
        scores = {}
        for slug, toks in tokens.items():
            firsts = [next((i for i, tok in enumerate(toks) if tok.startswith(term)), None) for term in terms]
            if all(f is not None for f in firsts):
                scores[slug] = sum(firsts)
        want |= {(r["query_id"], rank, slug, score) for rank, (slug, score) in enumerate(ranked(scores), 1)}
    got = {tuple(r) for r in site.title_search_hits(spark, t).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_tag_search_hits(spark, folder):
    t = tables(folder)
    _, pub = published_titles(spark, t)
    tags = defaultdict(set)
    for r in site.note_tags(spark, t).collect():
        if r["path"] in pub:
            tags[pub[r["path"]]].add(r["tag"].lower())
    ordered = {slug: sorted(ts) for slug, ts in tags.items()}
    want = set()
    for r in site.search_log(spark, t).collect():
        text = r["query"].strip()
        if not text.startswith("#") or re.search(r"\s", text) or len(text) == 1:
            continue
        term = text[1:].lower()
        scores = {slug: min(i for i, tag in enumerate(ts) if tag.startswith(term))
                  for slug, ts in ordered.items() if any(tag.startswith(term) for tag in ts)}
        want |= {(r["query_id"], rank, slug, score) for rank, (slug, score) in enumerate(ranked(scores), 1)}
    got = {tuple(r) for r in site.tag_search_hits(spark, t).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_tag_rollup(spark, folder):
    t = tables(folder)
    _, pub = published_titles(spark, t)
    members = defaultdict(set)
    for r in site.note_tags(spark, t).collect():
        if r["path"] in pub:
            parts = r["tag"].split("/")
            for i in range(1, len(parts) + 1):
                members["/".join(parts[:i])].add(r["path"])
    slugs = set(pub.values())
    want = {(tag, len(ps), f"tags/{tag}" in slugs) for tag, ps in members.items()}
    assert {tuple(r) for r in site.tag_rollup(spark, t).collect()} == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_node_degree_and_orphans(spark, folder):
    t = tables(folder)
    edges = [tuple(r) for r in site.graph_edges(spark, t).collect()]
    degree = Counter()
    for source, target, _ in edges:
        for node in {source, target}:
            degree[node] += 1
    got = {r["node"]: r["degree"] for r in site.node_degree(spark, t).collect()}
    assert got == dict(degree)
    simple = {r["slug"]: r["simple_slug"] for r in site.file_slugs(spark, t).collect()}
    linked = {n for s, tg, kind in edges if kind == "link" and s != tg for n in (s, tg)}
    _, pub = published_titles(spark, t)
    want = {slug for slug in pub.values() if simple[slug] not in linked}
    assert {r["slug"] for r in site.orphan_notes(spark, t).collect()} == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_folder_summary(spark, folder):
    t = tables(folder)
    nodes = [r.asDict() for r in site.folder_hierarchy(spark, t).collect()]
    files, subfolders = Counter(), Counter()
    for n in nodes:
        (subfolders if n["is_folder"] else files)[n["parent"]] += 1
    _, pub = published_titles(spark, t)
    described = {("" if s == "index" else s[: -len("/index")]) for s in pub.values()
                 if s == "index" or s.endswith("/index")}
    folders = {n["node"] for n in nodes if n["is_folder"]} | {""}
    want = {(f, files[f], subfolders[f], f in described) for f in folders}
    assert {tuple(r) for r in site.folder_summary(spark, t).collect()} == want


def _slug_segment(text: str) -> str:
    text = re.sub(r"\s", "-", text)
    return re.sub(r"[?#]", "", text.replace("&", "-and-").replace("%", "-percent"))


def _as_list(value, slug: bool):
    if value is None:
        return None
    items = [str(v) for v in value] if isinstance(value, list) else [p.strip() for p in str(value).split(",")]
    items = [i for i in items if i != ""]
    if slug:
        items = [_slug_segment(i) for i in items]
    out = []
    for i in items:
        if i not in out:
            out.append(i)
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_front_matter_against_yaml_parser(spark, folder):
    yaml = pytest.importorskip("yaml")
    t = tables(folder)
    got = {r["path"]: r for r in site.note_front_matter(spark, t).collect()}
    drafts = {r["path"] for r in site.notes(spark, t).filter("is_draft").select("path").collect()}
    checked = 0
    for r in site.files(spark, t).filter("path like '%.md'").collect():
        raw = r["raw"] or ""
        m = re.match(r"---[ \t]*\r?\n(.*?)\r?\n---[ \t]*(?:\r?\n|$)", raw, re.S)
        meta = yaml.load(m.group(1), Loader=yaml.BaseLoader) if m else {}
        meta = {k: (None if v == "" else v) for k, v in meta.items()} if isinstance(meta, dict) else {}
        stem = r["path"].rsplit("/", 1)[-1].removesuffix(".md")
        title = meta.get("title")
        tags = meta.get("tags") if meta.get("tags") is not None else meta.get("tag")
        aliases = meta.get("aliases") if meta.get("aliases") is not None else meta.get("alias")
        row = got[r["path"]]
        assert row["title"] == (str(title) if title not in (None, "") else stem)
        assert row["tags"] == _as_list(tags, slug=True)
        assert row["aliases"] == _as_list(aliases, slug=False)
        assert row["permalink"] == (None if meta.get("permalink") is None else str(meta["permalink"]))
        assert row["description"] == (None if meta.get("description") is None else str(meta["description"]))
        assert (r["path"] in drafts) == (meta.get("draft") == "true")
        checked += 1
    assert checked == len(got)

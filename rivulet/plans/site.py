"""Notes-corpus jobs: one function per query over a folder of tables.

Reads ``note_files (path, raw, mtime)``, ``note_history (path, committed_at, author)``,
``note_changes (seq, type, path, raw, changed_at)`` and ``search_queries (query_id,
query)``. The site is built at a fixed run time, 2025-12-22 04:00:00 UTC, which
stands in for missing or invalid dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import changes as ch
from rivulet.operators import embeds as em
from rivulet.operators import graph
from rivulet.operators import hierarchy as hi
from rivulet.operators import ignores
from rivulet.operators import links as lk
from rivulet.operators import notes as nt
from rivulet.operators import search as se
from rivulet.session import checkpoint_root, spread, table_path, work_folder

RUN_TIME = dt.datetime(2025, 12, 22, 4, 0, 0, tzinfo=dt.timezone.utc)
GRAPH_SEED = "/"
GRAPH_DEPTH = 2


# ---------------------------------------------------------------- inputs

def files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(spark.read.parquet(table_path(tables_dir, "note_files")).select("path", "raw", "mtime"))


def history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "note_history"))


def change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "note_changes"))


def search_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "search_queries"))


def notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nt.notes_frame(files(spark, tables_dir))


def materialized_notes(spark: SparkSession, tables_dir: str, with_body: bool = True) -> DataFrame:
    """The notes frame computed once and checkpointed (reliably, to the shared folder).

    Jobs that read the notes in several branches (links, tags, text, dates) reuse
    it instead of re-running the text extraction per branch, and their plans start
    from a plain scan instead of the long expression lineage. Jobs on metadata and tags
    leave the bodies out.
    """
    checkpoint_root(spark)
    unused = ["raw"] if with_body else ["raw", "body"]
    return notes(spark, tables_dir).drop(*unused).checkpoint(eager=True)


class Corpus:
    """Shared inputs of one corpus job, each derived at most once."""

    def __init__(self, spark: SparkSession, tables_dir: str, materialize: bool = True, with_body: bool = True):
        self.spark = spark
        self.tables_dir = tables_dir
        self.notes = materialized_notes(spark, tables_dir, with_body) if materialize else notes(spark, tables_dir)
        self.pub = nt.published(self.notes)
        self._cache: dict = {}

    def _get(self, key, build):
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    @property
    def dates(self) -> DataFrame:
        return self._get("dates", lambda: nt.note_dates(self.notes, history(self.spark, self.tables_dir), RUN_TIME))

    @property
    def tags(self) -> DataFrame:
        return self._get("tags", lambda: nt.note_tags(self.pub))

    @property
    def listing(self) -> DataFrame:
        return self._get("listing", lambda: nt.corpus_listing(files(self.spark, self.tables_dir)))

    @property
    def known(self) -> DataFrame:
        return self._get("known", lambda: lk.known_slugs(self.listing, self.pub))

    def targets(self, strategy: str = "shortest") -> DataFrame:
        def build():
            internal = lk.internal_links(nt.note_links(self.pub), self.pub)
            return lk.resolve_links(internal, self.known if strategy == "shortest" else None, strategy)
        return self._get(("targets", strategy), build)

    @property
    def link_places(self) -> DataFrame:
        """Every internal and same-page link of published notes with the simple slug it leads to."""
        links = nt.note_links(self.pub).filter(F.col("class") != "external").join(self.pub.select("path", "slug", "simple_slug"), "path")
        found = lk.resolve_links(links.filter(F.col("class") == "internal"), self.known, "shortest", keep=("pos",))
        return (links.join(found.withColumnRenamed("target", "_found"), ["path", "pos"], "left")
                .withColumn("target_slug", F.when(F.col("class") == "same-page", F.col("simple_slug")).otherwise(F.col("_found")))
                .select("path", "pos", "kind", "is_embed", "class", "simple_slug", "target", "anchor", "target_slug"))

    @property
    def bodies(self) -> DataFrame:
        """Body of each published page, by simple slug."""
        return hi.one_note_each(self.pub, "simple_slug", "body")

    @property
    def edges(self) -> DataFrame:
        return self._get("edges", lambda: lk.graph_edges(self.pub, self.targets("shortest"), self.tags))

    @property
    def nodes(self) -> DataFrame:
        return self._get("nodes", lambda: hi.folder_hierarchy(self.pub))

    @property
    def content(self) -> DataFrame:
        return self._get("content", lambda: nt.plain_text(self.pub).select("path", "content"))

    @property
    def stored_content(self) -> DataFrame:
        """The same text, extracted once and stored in the shared folder for jobs that read it several times."""
        def build():
            folder = work_folder(self.spark, "content")
            self.content.write.parquet(folder)
            return self.spark.read.parquet(folder)
        return self._get("stored_content", build)


def published(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nt.published(notes(spark, tables_dir))


def dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nt.note_dates(notes(spark, tables_dir), history(spark, tables_dir), RUN_TIME)


def link_targets(spark: SparkSession, tables_dir: str, strategy: str) -> DataFrame:
    return Corpus(spark, tables_dir).targets(strategy)


def edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Corpus(spark, tables_dir).edges


def nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hi.folder_hierarchy(published(spark, tables_dir))


def content(spark: SparkSession, tables_dir: str) -> DataFrame:
    text = nt.plain_text(published(spark, tables_dir))
    return text.select("path", "content")


# ---------------------------------------------------------------- files and metadata

def corpus_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file outside ignored folders, with its slug and whether it is a note."""
    return nt.corpus_listing(files(spark, tables_dir)).select("path", "slug", "is_note", "has_text")


def ignored_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that the corpus's own .gitignore files keep off the site, with the deciding rule."""
    return ignores.ignored_files(files(spark, tables_dir).select("path"), spark.read.parquet(table_path(tables_dir, "ignore_files")))


def file_slugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URL key and simple slug of every file."""
    return nt.with_keys(files(spark, tables_dir)).select("path", "slug", "simple_slug")


def note_front_matter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title, tags, aliases, permalink and description lifted from front matter."""
    return notes(spark, tables_dir).select("path", "title", "tags", "aliases", "permalink", "description")


def note_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Front-matter and inline tags of every note, slugged and distinct."""
    return nt.note_tags(notes(spark, tables_dir))


def note_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Created, modified and published times from front matter, history and file time."""
    return dates(spark, tables_dir)


def note_plain_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain text without comments and markup, HTML-escaped, with words and minutes."""
    return nt.plain_text(notes(spark, tables_dir)).select("path", "text", "words", "minutes")


def note_excerpt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stated description, else leading whole sentences of the plain text."""
    return nt.excerpt(notes(spark, tables_dir))


def note_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every link occurrence of note bodies, classed internal, external or same-page."""
    return nt.note_links(notes(spark, tables_dir))


def note_outline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table of contents: headings to level 3 with unique anchors and rebased depth."""
    return nt.outline(notes(spark, tables_dir))


def published_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notes that are not drafts, with their slug."""
    return published(spark, tables_dir).select("path", "slug")


# ---------------------------------------------------------------- links and graph

def link_targets_shortest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Internal links resolved by the shortest unique file name, else from the root."""
    return link_targets(spark, tables_dir, "shortest")


def link_targets_absolute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Internal links resolved from the corpus root."""
    return link_targets(spark, tables_dir, "absolute")


def link_targets_relative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Internal links resolved from the linking note's folder."""
    return link_targets(spark, tables_dir, "relative")


def broken_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wiki links whose slugged target is not a known slug."""
    c = Corpus(spark, tables_dir)
    return lk.broken_links(nt.note_links(c.notes), c.known)


def embed_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeds of published notes filled with the target note, section or block."""
    c = Corpus(spark, tables_dir)
    embeds = c.link_places.filter(F.col("is_embed") & (F.col("kind") == "wiki") & (F.col("class") == "internal")).checkpoint()
    return em.expand_nested(em.resolve_embeds(embeds.select("path", "pos", "target_slug", "anchor"), c.bodies), embeds)


def broken_anchors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and embeds that reach a published note without the heading or block they name."""
    c = Corpus(spark, tables_dir)
    return em.broken_anchors(c.link_places, c.bodies)


def alias_redirects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aliases and permalinks of published notes with relative redirect hrefs."""
    return lk.alias_redirects(published(spark, tables_dir))


def backlinks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published notes linking to each published note."""
    c = Corpus(spark, tables_dir)
    return lk.backlinks(c.pub, c.targets("shortest"))


def graph_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links between published notes plus note-to-tag edges."""
    return Corpus(spark, tables_dir).edges


def graph_neighbourhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes within two undirected hops of the root page."""
    return lk.neighbourhood(Corpus(spark, tables_dir).edges, GRAPH_SEED, GRAPH_DEPTH)


def node_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges touching each graph node and its drawn radius."""
    return lk.node_degree(Corpus(spark, tables_dir).edges)


def local_graphs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The local graph of every page: the edges among it and the nodes one hop away."""
    c = Corpus(spark, tables_dir)
    edges = lk.graph_edges(c.pub, c.targets("shortest"), c.tags)
    return graph.local_graphs(edges, c.pub.select(F.col("simple_slug").alias("page")))


def note_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of every published note over the links between notes."""
    c = Corpus(spark, tables_dir)
    links = lk.graph_edges(c.pub, c.targets("shortest"), c.tags, show_tags=False)
    return graph.importance(links, c.pub.select(F.col("simple_slug").alias("slug")))


def orphan_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published notes with no link edge to or from another note."""
    c = Corpus(spark, tables_dir)
    return lk.orphans(c.pub, c.edges)


# ---------------------------------------------------------------- tree and listings

def folder_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folder and file nodes of the site tree."""
    return nodes(spark, tables_dir)


def folder_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direct children counts of each folder page."""
    c = Corpus(spark, tables_dir, with_body=False)
    return hi.folder_summary(c.pub, c.nodes)


def breadcrumbs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ancestor chains of published notes."""
    c = Corpus(spark, tables_dir, with_body=False)
    return hi.breadcrumbs(c.pub, c.nodes)


def tag_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notes per tag prefix and whether the tag has its own page."""
    c = Corpus(spark, tables_dir, materialize=False)
    return hi.tag_rollup(c.pub, c.tags)


def top_notes_per_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First ten notes of each tag page in listing order, with the total."""
    c = Corpus(spark, tables_dir, with_body=False)
    return hi.top_per_tag(c.pub, c.tags, c.dates)


def recent_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three newest published notes and how many remain."""
    c = Corpus(spark, tables_dir, with_body=False)
    return hi.recent_notes(c.pub, c.dates)


def feed_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten newest published notes with absolute links, for the feed."""
    c = Corpus(spark, tables_dir, with_body=False)
    return hi.feed_entries(c.pub, c.dates)


def url_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absolute location and last-modified time of every published note."""
    c = Corpus(spark, tables_dir, with_body=False)
    return hi.url_catalog(c.pub, c.dates)


def explorer_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explorer ranks: folders first, natural name order, tags folder hidden."""
    return hi.explorer_order(nodes(spark, tables_dir))


# ---------------------------------------------------------------- whole build

def content_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per published note: slug, path, title, links, tags, text, date, description."""
    return content_index_of(Corpus(spark, tables_dir))


def content_index_of(c: Corpus, include_empty: bool = True) -> DataFrame:
    """Content index rows; ``include_empty=False`` leaves out notes without text."""
    links = (c.targets("shortest").groupBy("path")
             .agg(F.array_sort(F.collect_set("target")).alias("links")))
    text = nt.plain_text(c.pub).select("path", "content")
    desc = nt.excerpt(c.pub).select("path", "description")
    tags = c.tags.groupBy("path").agg(F.array_sort(F.collect_set("tag")).alias("tags"))
    if not include_empty:
        text = text.filter(F.col("content") != "")
    return (c.pub.select("path", "slug", "title").join(links, "path", "left").join(tags, "path", "left")
            .join(text, "path", "inner" if not include_empty else "left")
            .join(desc, "path", "left").join(c.dates, "path", "left")
            .select("slug", F.col("path").alias("file_path"), "title",
                    F.coalesce("links", F.array().cast("array<string>")).alias("links"),
                    F.coalesce("tags", F.array().cast("array<string>")).alias("tags"),
                    "content", F.col("modified").alias("date"), "description"))


def site_corpus_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole site build: listing, keys, metadata, text, resolved links, drafts dropped,
    content index plus each page's backlinks and outline size."""
    c = Corpus(spark, tables_dir)
    idx = content_index_of(c)
    back = lk.backlinks(c.pub, c.targets("shortest")).groupBy("slug").agg(F.count(F.lit(1)).alias("backlinks"))
    toc = nt.outline(c.notes).groupBy("path").agg(F.count(F.lit(1)).alias("toc_entries"))
    return (idx.join(back, "slug", "left").join(toc, idx["file_path"] == toc["path"], "left").drop("path")
            .withColumn("backlinks", F.coalesce("backlinks", F.lit(0)))
            .withColumn("toc_entries", F.coalesce("toc_entries", F.lit(0))))


# ---------------------------------------------------------------- changes

def corpus_change_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus after the change log: last event per path, deletes removed."""
    return ch.apply_changes(files(spark, tables_dir), change_log(spark, tables_dir))


def changed_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folder pages to rebuild, with the number of events under each."""
    return ch.changed_folders(change_log(spark, tables_dir))


def changed_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag pages to rebuild: tags of old and new versions of changed notes."""
    return ch.changed_tags(files(spark, tables_dir), change_log(spark, tables_dir))


# ---------------------------------------------------------------- search

def search_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings of title, content and tag tokens of published notes."""
    c = Corpus(spark, tables_dir)
    return se.postings(c.pub, c.tags, c.content)


def title_search_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain queries against note titles, best eight per query."""
    return se.title_hits(published(spark, tables_dir), search_log(spark, tables_dir))


def tag_search_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'#tag' queries against note tags, best eight per query."""
    c = Corpus(spark, tables_dir, with_body=False)
    return se.tag_hits(c.pub, c.tags, search_log(spark, tables_dir))


def search_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged query over titles, content and tags."""
    c = Corpus(spark, tables_dir, materialize=False)
    return se.search_hits(c.pub, c.tags, c.stored_content, search_log(spark, tables_dir))


def search_snippets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highlighted snippet of each search hit."""
    c = Corpus(spark, tables_dir, materialize=False)
    log = search_log(spark, tables_dir)
    hits = se.search_hits(c.pub, c.tags, c.stored_content, log)
    return se.snippets(hits, log, c.pub, c.stored_content)


def search_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each search text was asked and how often it found nothing."""
    c = Corpus(spark, tables_dir, materialize=False)
    log = search_log(spark, tables_dir)
    return se.demand(log, se.search_hits(c.pub, c.tags, c.stored_content, log))


def site_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole search job: hits with their field, score and snippet."""
    c = Corpus(spark, tables_dir, materialize=False)
    log = search_log(spark, tables_dir)
    hits = se.search_hits(c.pub, c.tags, c.stored_content, log)
    snips = se.snippets(hits, log, c.pub, c.stored_content)
    return hits.join(snips, ["query_id", "rank", "slug"], "left")

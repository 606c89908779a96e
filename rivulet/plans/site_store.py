"""A stored site that follows its corpus: files, pages and search index, refreshed from a change log.

Every table is kept in segments. The first holds the whole site; each refresh adds one with its differences,
so that it writes in proportion to the changes and reads the old and new versions of changed notes alone:

* ``files`` gains the new state of each changed path; the latest segment counts,
* ``pages`` gains how many published notes more or fewer have each page; a page is there while the sum is
  above 0,
* ``entries``, the search index, gains rows that count +1 or -1, in partitions by the first letter of the
  token, so that a search opens only the letters it asks for.

All tables of a refresh become live in one step. :meth:`SiteStore.compact` joins the segments again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import changes as ch
from rivulet.operators import hierarchy as hi
from rivulet.operators import links as lk
from rivulet.operators import notes as nt
from rivulet.operators import search as se
from rivulet.plans import site
from rivulet.session import checkpoint_root, work_folder
from rivulet.sources.snapshots import Snapshot, SnapshotStore

SCHEMAS = {
    "files": "path string, raw string, mtime timestamp, deleted boolean, segment long",
    "pages": "kind string, page string, notes long",
    "entries": "path string, slug string, field string, token string, pos int, n long",
}
ENTRY = ("path", "slug", "field", "token", "pos")


def note_pages(pub: DataFrame) -> DataFrame:
    """The pages that each published note has a part in: distinct (path, kind, page).

    ``note`` is its own page, unless it describes a folder or a tag; ``folder`` the index of each folder
    around it; ``tag`` the page of each tag and of the tags above it, and the list of tags; ``alias`` each
    redirect to it.
    """
    slug = F.col("slug")
    folders = F.filter(hi.prefixes(F.regexp_replace(slug, r"/?[^/]*$", "")), lambda f: (f != "") & (f != "tags"))
    own = F.when(~slug.endswith("/index") & ~slug.startswith("tags/"), F.array(slug)).otherwise(F.array())
    tag = F.when(slug.startswith("tags/"), F.array(F.lit("tags/index"), slug)).otherwise(F.array(F.lit("tags/index")))
    page = lambda kind, pages: pub.select("path", F.lit(kind).alias("kind"), F.explode(pages).alias("page"))
    tags = nt.note_tags(pub).select("path", F.lit("tag").alias("kind"), F.explode(hi.prefixes(F.col("tag"))).alias("page"))
    aliases = lk.alias_table(pub.withColumn("slug", F.col("path")))  # keeps apart notes that share a slug
    return (page("note", own).unionByName(page("folder", F.transform(folders, lambda f: F.concat(f, F.lit("/index")))))
            .unionByName(page("tag", tag)).unionByName(tags.withColumn("page", F.concat(F.lit("tags/"), "page")))
            .unionByName(aliases.select(F.col("slug").alias("path"), F.lit("alias").alias("kind"), F.col("alias_slug").alias("page"))).distinct())


def index_entries(pub: DataFrame) -> DataFrame:
    """Distinct tokens of each note's title, text and tags with their first position."""
    text = nt.plain_text(pub).select("path", "text")
    tags = nt.note_tags(pub).groupBy("path").agg(F.array_sort(F.collect_set(F.lower("tag"))).alias("tokens"))
    fields = (pub.select("path", F.lit("title").alias("field"), se.tokens_of(F.col("title")).alias("tokens"))
              .unionByName(text.select("path", F.lit("content").alias("field"), se.tokens_of(F.col("text")).alias("tokens")))
              .unionByName(tags.select("path", F.lit("tags").alias("field"), "tokens")))
    firsts = fields.select("path", "field", F.posexplode("tokens").alias("pos", "token")).groupBy("path", "field", "token").agg(F.min("pos").alias("pos"))
    return firsts.join(pub.select("path", "slug"), "path").select(*ENTRY)


def _initial(token: Column) -> Column:
    """The partition of a token: its first letter or digit if that is a plain one."""
    first = F.lower(F.substring(token, 1, 1))
    return F.when(first.rlike("^[a-z0-9]$"), first).otherwise("other")


@dataclass
class Refresh:
    """What a refresh has changed: ``pages`` (kind, page, action) and ``entries`` (the index rows, with action)."""

    pages: DataFrame
    entries: DataFrame


class SiteStore:
    """The stored site under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        checkpoint_root(spark)
        self.spark, self.store = spark, SnapshotStore(spark, root)

    def _read(self, snapshot: Snapshot, table: str, values: list[str] | None = None) -> DataFrame:
        return self.store.read(snapshot, table, SCHEMAS[table], values)

    def _add(self, snapshot: Snapshot, table: str, rows: DataFrame, part: Column | None = None) -> Snapshot:
        """Stage rows as the next segment of a table."""
        segment = F.lit(f"{snapshot.version + 1:012d}")
        named = rows.withColumn("_segment", segment if part is None else F.concat(part, F.lit("-"), segment))
        return snapshot.changed(table, self.store.stage(table, named, "_segment"))

    def files(self, snapshot: Snapshot | None = None, paths: DataFrame | None = None) -> DataFrame:
        """The corpus (path, raw, mtime) as of the last refresh, or only some ``paths`` of it."""
        rows = self._read(snapshot or self.store.current(), "files")
        if paths is not None:
            rows = rows.join(paths, "path", "left_semi")
        last = rows.groupBy("path").agg(F.max(F.struct("segment", "deleted", "raw", "mtime")).alias("f"))
        return last.filter("not f.deleted").select("path", "f.raw", "f.mtime")

    def _published(self, files: DataFrame) -> DataFrame:
        return nt.published(nt.notes_frame(files)).drop("raw").checkpoint()

    def build(self, files: DataFrame) -> None:
        """Store a whole corpus and everything derived from it, in place of what was there."""
        snapshot = self.store.current()
        snapshot = Snapshot(snapshot.version, snapshot.mark)
        pub = self._published(files)
        rows = files.select("path", "raw", "mtime", F.lit(False).alias("deleted"), F.lit(snapshot.version + 1).cast("long").alias("segment"))
        snapshot = self._add(snapshot, "files", rows)
        snapshot = self._add(snapshot, "pages", note_pages(pub).groupBy("kind", "page").agg(F.count("*").alias("notes")))
        snapshot = self._add(snapshot, "entries", index_entries(pub).withColumn("n", F.lit(1).cast("long")), _initial(F.col("token")))
        self.store.commit(snapshot)

    def refresh(self, changes: DataFrame) -> Refresh:
        """Apply a change log (seq, type, path, raw, changed_at); the last event of a path counts.

        ``pages`` of the result lists every page that an old or new version of a changed note has a part
        in, to ``write`` if it still has a published note and to ``delete`` if not.
        """
        snapshot = self.store.current()
        last = ch.latest_events(changes).checkpoint()
        state = last.select("path", "raw", F.col("changed_at").alias("mtime"), (F.col("type") == "delete").alias("deleted"),
                            F.lit(snapshot.version + 1).cast("long").alias("segment"))
        old = self._published(self.files(snapshot, last.filter("path like '%.md'").select("path")))
        new = self._published(state.filter("not deleted").select("path", "raw", "mtime"))
        signed = lambda rows: rows(new).withColumn("n", F.lit(1)).unionByName(rows(old).withColumn("n", F.lit(-1)))
        pages = signed(note_pages).groupBy("kind", "page").agg(F.sum("n").alias("notes")).checkpoint()
        entries = signed(index_entries).groupBy(*ENTRY).agg(F.sum("n").alias("n")).filter("n != 0").checkpoint()
        snapshot = self._add(snapshot, "files", state)
        snapshot = self._add(snapshot, "pages", pages.filter("notes != 0"))
        snapshot = self._add(snapshot, "entries", entries, _initial(F.col("token")))
        self.store.commit(snapshot)
        here = self._read(snapshot, "pages").groupBy("kind", "page").agg(F.sum("notes").alias("total"))
        action = F.when(F.col("total") > 0, "write").otherwise("delete")
        return Refresh(pages.select("kind", "page").join(here, ["kind", "page"], "left").select("kind", "page", action.alias("action")),
                       entries.select(*ENTRY, F.when(F.col("n") > 0, "add").otherwise("remove").alias("action")))

    def pages(self) -> DataFrame:
        """All pages of the site: (kind, page, notes)."""
        rows = self._read(self.store.current(), "pages").groupBy("kind", "page").agg(F.sum("notes").alias("notes"))
        return rows.filter("notes > 0")

    def entries(self, initials: list[str] | None = None) -> DataFrame:
        """The search index, or its part for some first letters."""
        snapshot = self.store.current()
        parts = [v for v in snapshot.tables.get("entries", {}) if initials is None or v.rpartition("-")[0] in initials]
        return self._read(snapshot, "entries", parts).groupBy(*ENTRY).agg(F.sum("n").alias("n")).filter("n > 0").drop("n")

    def search(self, queries: DataFrame, k: int = 8) -> DataFrame:
        """Answer a query log from the index alone; no note is read."""
        terms = queries.select(F.explode(se.tokens_of(F.regexp_replace("query", "#", " "))).alias("term"))
        initials = [r[0] for r in terms.select(_initial(F.col("term"))).distinct().collect()]  # 37 at most
        return se.hits_in(self.entries(initials).select("slug", "field", "pos", "token"), queries, k)

    def compact(self) -> None:
        """Join the segments of each table into one."""
        entries, pages, files = self.entries(), self.pages(), self.files()
        snapshot = self.store.current()
        fresh = Snapshot(snapshot.version, snapshot.mark)
        fresh = self._add(fresh, "files", files.withColumns({"deleted": F.lit(False), "segment": F.lit(snapshot.version + 1).cast("long")}))
        fresh = self._add(fresh, "pages", pages)
        self.store.commit(self._add(fresh, "entries", entries.withColumn("n", F.lit(1).cast("long")), _initial(F.col("token"))))


def _refreshed(spark: SparkSession, tables_dir: str) -> Refresh:
    stored = SiteStore(spark, work_folder(spark, "site"))
    stored.build(site.files(spark, tables_dir))
    return stored.refresh(site.change_log(spark, tables_dir))


def site_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages to write or delete after the change log."""
    return _refreshed(spark, tables_dir).pages


def search_index_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search index entries that the change log adds and removes."""
    return _refreshed(spark, tables_dir).entries.select("path", "field", "token", "action", "pos")

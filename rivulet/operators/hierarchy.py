"""Site tree and listings: folders, breadcrumbs, tag rollups, ordered lists, feeds.

Variable-depth rollups explode each slug or tag into its prefixes and group by
prefix, so every prefix is one key of an ordinary hash aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions import text as tx
from rivulet.operators.ranking import add_row_numbers

BASE_URL = "https://example.org/site/"


def prefixes(path: Column) -> Column:
    """All '/'-prefixes of a path, shortest first ('a/b/c' gives a, a/b, a/b/c)."""
    segs = F.split(path, "/")
    return F.transform(F.sequence(F.lit(1), F.size(segs)),
                       lambda n: F.array_join(F.slice(segs, F.lit(1), n), "/"))


def one_note_each(pub: DataFrame, key: str, *columns: str) -> DataFrame:
    """One row per value of ``key``: of notes that share it, the one with the smallest path."""
    first = pub.groupBy(key).agg(F.min_by(F.struct(*columns), "path").alias("_note"))
    return first.select(key, *[F.col("_note").getField(c).alias(c) for c in columns])


def folder_hierarchy(pub: DataFrame) -> DataFrame:
    """Folder and file nodes of the site tree with parent, depth and display name.

    One row per node. A note that shares its slug with a folder is that folder's node.
    """
    segs = F.split(F.col("slug"), "/")
    n = F.size(segs)
    path_segs = F.split(F.regexp_replace(F.col("path"), r"\.md$", ""), "/")
    folders = pub.select("slug", F.posexplode(F.slice(segs, F.lit(1), F.greatest(n - 1, F.lit(0)))).alias("i", "seg"),
                         path_segs.alias("_orig"), segs.alias("_segs"))
    folder_nodes = folders.select(
        F.array_join(F.slice("_segs", F.lit(1), F.col("i") + 1), "/").alias("node"),
        F.try_element_at("_orig", F.col("i") + 1).alias("orig"), F.col("seg"), (F.col("i") + 1).alias("depth"))
    folder_nodes = folder_nodes.groupBy("node").agg(F.min("orig").alias("orig"), F.first("seg").alias("seg"),
                                                   F.first("depth").alias("depth"))
    index_titles = (pub.filter(F.col("slug").endswith("/index"))
                    .groupBy(F.regexp_replace("slug", r"/index$", "").alias("node"))
                    .agg(F.min_by("title", "path").alias("index_title")))
    folder_rows = (folder_nodes.join(index_titles, "node", "left")
                   .select("node", F.col("depth").cast("int").alias("depth"), F.lit(True).alias("is_folder"),
                           F.coalesce("index_title", "orig", "seg").alias("name")))
    files = (one_note_each(pub.filter(F.element_at(segs, -1) != "index"), "slug", "title")
             .join(folder_nodes.select(F.col("node").alias("slug")), "slug", "left_anti")
             .select(F.col("slug").alias("node"), n.cast("int").alias("depth"), F.lit(False).alias("is_folder"),
                     F.col("title").alias("name")))
    nodes = folder_rows.unionByName(files)
    parent = F.regexp_extract(F.col("node"), r"^(.*)/[^/]*$", 1)
    return nodes.select("node", parent.alias("parent"), "depth", "is_folder", "name")


def folder_summary(pub: DataFrame, nodes: DataFrame) -> DataFrame:
    """Direct child files and folders of each folder (and the root '')."""
    counts = nodes.groupBy(F.col("parent").alias("folder")).agg(
        F.count_if(~F.col("is_folder")).alias("files"), F.count_if(F.col("is_folder")).alias("subfolders"))
    folders = nodes.filter("is_folder").select(F.col("node").alias("folder")).unionByName(
        pub.sparkSession.createDataFrame([("",)], "folder string"))
    described = pub.select(F.when(F.col("slug") == "index", F.lit(""))
                           .otherwise(F.regexp_replace("slug", r"/index$", "")).alias("folder"),
                           F.col("slug")).filter((F.col("slug") == "index") | F.col("slug").endswith("/index"))
    return (folders.join(counts, "folder", "left")
            .join(described.select("folder", F.lit(True).alias("has_index")).distinct(), "folder", "left")
            .select("folder", F.coalesce("files", F.lit(0)).cast("long").alias("files"),
                    F.coalesce("subfolders", F.lit(0)).cast("long").alias("subfolders"),
                    F.coalesce("has_index", F.lit(False)).alias("has_index")))


def breadcrumbs(pub: DataFrame, nodes: DataFrame) -> DataFrame:
    """Ordered ancestor chain of every published note with display names."""
    segs = F.split(F.col("slug"), "/")
    is_index = F.element_at(segs, -1) == "index"
    depth = F.when(is_index, F.size(segs) - 1).otherwise(F.size(segs))
    rows = one_note_each(pub, "slug", "simple_slug", "title").select(
        "slug", "simple_slug", "title", is_index.alias("_index"), segs.alias("_segs"),
        F.explode(F.sequence(F.lit(0), depth)).alias("level"), depth.alias("_last"))
    folder = F.array_join(F.slice("_segs", F.lit(1), F.greatest(F.col("level"), F.lit(1))), "/")
    names = nodes.filter("is_folder").select(F.col("node").alias("_folder"), F.col("name").alias("_fname"))
    rows = rows.withColumn("_folder", F.when(F.col("level") > 0, folder)).join(names, "_folder", "left")
    is_note_level = (F.col("level") == F.col("_last")) & ~F.col("_index")
    name = (F.when(F.col("level") == 0, F.lit("Home"))
            .when(is_note_level, F.col("title"))
            .otherwise(F.col("_fname")))
    crumb = (F.when(F.col("level") == 0, F.lit("/"))
             .when(is_note_level, F.col("simple_slug"))
             .otherwise(F.concat(F.col("_folder"), F.lit("/"))))
    return rows.select("slug", F.col("level").cast("int").alias("level"), crumb.alias("crumb_slug"),
                       F.replace(name, F.lit("-"), F.lit(" ")).alias("name"),
                       (F.col("level") != F.col("_last")).alias("is_link"))


def tag_members(pub: DataFrame, tags: DataFrame) -> DataFrame:
    """(tag prefix, path) for every published note under each tag prefix, once."""
    return (tags.join(pub.select("path"), "path", "left_semi")
            .select("path", F.explode(prefixes(F.col("tag"))).alias("tag")).distinct())


def tag_rollup(pub: DataFrame, tags: DataFrame) -> DataFrame:
    """Published notes per tag prefix, and whether a 'tags/<prefix>' note describes it."""
    counts = tag_members(pub, tags).groupBy("tag").agg(F.count(F.lit(1)).alias("notes"))
    pages = pub.filter(F.col("slug").startswith("tags/")).select(
        F.substring(F.col("slug"), 6, 1 << 30).alias("tag"), F.lit(True).alias("has_page")).distinct()
    return (counts.join(pages, "tag", "left")
            .select("tag", "notes", F.coalesce("has_page", F.lit(False)).alias("has_page")))


def listing_order() -> list[Column]:
    """Newest modified first, then slug ascending."""
    return [F.col("modified").desc_nulls_last(), F.col("slug").asc()]


def top_per_tag(pub: DataFrame, tags: DataFrame, dates: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` members of each tag prefix in listing order, with the member total."""
    members = tag_members(pub, tags).join(pub.select("path", "slug"), "path").join(dates.select("path", "modified"), "path")
    w = Window.partitionBy("tag").orderBy(*listing_order())
    ranked = members.withColumn("rank", F.row_number().over(w))
    totals = members.groupBy("tag").agg(F.count(F.lit(1)).alias("total"))
    return (ranked.filter(F.col("rank") <= n).join(totals, "tag")
            .select("tag", F.col("rank").cast("int").alias("rank"), "slug", "total"))


def newest(pub: DataFrame, dates: DataFrame, k: int, where: Column | None = None) -> DataFrame:
    """The ``k`` newest published notes with rank and the count of notes not shown.

    A top-k: Spark keeps ``k`` rows per task before the single final sort. The total
    is one scalar counted by a separate aggregation. ``where`` (a condition on path,
    slug, title or modified) narrows the notes first.
    """
    rows = pub.select("path", "slug", "title").join(dates.select("path", "modified"), "path")
    if where is not None:
        rows = rows.filter(where)
    total = rows.count()
    top = rows.orderBy(*listing_order()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*listing_order())))
    return ranked.withColumn("remaining", F.lit(total - min(total, k)))


def recent_notes(pub: DataFrame, dates: DataFrame, k: int = 3, where: Column | None = None) -> DataFrame:
    """The ``k`` newest notes for the recent-notes list, with how many remain."""
    return newest(pub, dates, k, where).select(F.col("rank").cast("int").alias("rank"), "slug", "title", "modified",
                                        F.col("remaining").cast("long").alias("remaining"))


def feed_entries(pub: DataFrame, dates: DataFrame, limit: int = 10, base: str = BASE_URL,
                 where: Column | None = None) -> DataFrame:
    """The newest notes for the site feed with absolute links."""
    return newest(pub, dates, limit, where).select(
        F.col("rank").cast("int").alias("rank"), "slug", "title",
        F.concat(F.lit(base), tx.uri_encode(F.col("slug"))).alias("link"), F.col("modified").alias("pub_date"))


def url_catalog(pub: DataFrame, dates: DataFrame, base: str = BASE_URL) -> DataFrame:
    """Absolute, URI-encoded location and ISO last-modified time of each published note."""
    rel = F.when(F.col("simple_slug") == "/", F.lit("")).otherwise(tx.uri_encode(F.col("simple_slug")))
    return (pub.select("path", "slug", "simple_slug").join(dates.select("path", "modified"), "path")
            .select("slug", F.concat(F.lit(base), rel).alias("loc"),
                    F.date_format("modified", "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'").alias("lastmod")))


def natural_key(name: Column) -> Column:
    """Sort key for natural name order: each digit run is led by its length, so runs of any
    length compare by value; case and accents are ignored through the UNICODE_CI_AI collation."""
    def part(piece: Column) -> Column:
        digits = F.regexp_replace(piece, "^0+", "")
        return F.when(piece.rlike("^[0-9]"), F.concat(F.lpad(F.length(digits).cast("string"), 9, "0"), digits)).otherwise(piece)

    pieces = F.regexp_extract_all(name, F.lit(r"[0-9]+|[^0-9]+"), F.lit(0))
    return F.collate(F.array_join(F.transform(pieces, part), ""), "UNICODE_CI_AI")


def explorer_order(nodes: DataFrame, hidden: str = "tags", by: str = "name",
                   dates: DataFrame | None = None) -> DataFrame:
    """Rank siblings: folders first, then natural name order, then node; hides a folder tree.

    A folder may hold most of all notes: its children are ranked by many tasks.

    ``by="date"`` ranks files newest first (folders keep name order) and needs
    ``dates`` with (node, modified) for file nodes.
    """
    visible = nodes.filter((F.col("node") != hidden) & ~F.col("node").startswith(hidden + "/"))
    order = [F.col("is_folder").desc()]
    if by == "date":
        visible = visible.join(dates.select("node", "modified"), "node", "left")
        order.append(F.when(~F.col("is_folder"), F.col("modified")).desc_nulls_last())
    elif by != "name":
        raise ValueError(f"unknown order {by}")
    keyed = visible.withColumn("_name", natural_key(F.col("name")))
    numbered = add_row_numbers(keyed, ["parent"], [*order, F.col("_name"), F.col("node")], "_number")
    return numbered.select("node", "parent", (F.col("_number") + 1).cast("int").alias("rank"))


def folder_dates(pub: DataFrame, nodes: DataFrame, dates: DataFrame, run_ts) -> DataFrame:
    """Dates shown on folder pages: the dates of the folder's index note when it has
    one, else the latest dates of its direct children, else the run time."""
    from rivulet.functions.dates import ts_literal
    note_dates = pub.select("path", "slug").join(dates, "path")
    index = note_dates.filter((F.col("slug") == "index") | F.col("slug").endswith("/index")).select(
        F.when(F.col("slug") == "index", F.lit("")).otherwise(F.regexp_replace("slug", r"/index$", "")).alias("folder"),
        F.struct("created", "modified", "published").alias("_own"))
    children = (nodes.filter(~F.col("is_folder")).join(note_dates.withColumnRenamed("slug", "node"), "node")
                .groupBy(F.col("parent").alias("folder"))
                .agg(F.struct(F.max("created").alias("created"), F.max("modified").alias("modified"),
                              F.max("published").alias("published")).alias("_kids")))
    folders = nodes.filter("is_folder").select(F.col("node").alias("folder")).unionByName(
        pub.sparkSession.createDataFrame([("",)], "folder string"))
    run = ts_literal(run_ts)
    picked = F.coalesce(F.col("_own"), F.col("_kids"))
    return (folders.join(index, "folder", "left").join(children, "folder", "left")
            .select("folder", *[F.coalesce(picked[c], run).alias(c) for c in ("created", "modified", "published")]))

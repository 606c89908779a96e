"""Link graph of a notes corpus: resolution, broken links, redirects, backlinks, graph.

Lookups are equi-joins on slugs or final path segments, so Spark picks a broadcast or
shuffle join by size; nothing compares all pairs of notes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions import text as tx
from rivulet.session import checkpoint_root


def _segments(path: Column) -> Column:
    return F.split(path, "/")


def _folder_segments(slug: Column) -> Column:
    segs = _segments(slug)
    return F.slice(segs, F.lit(1), F.greatest(F.size(segs) - 1, F.lit(0)))


def alias_table(pub: DataFrame) -> DataFrame:
    """(alias_slug, slug, simple_slug) for aliases and permalinks of published notes."""
    aliases = pub.select("slug", "simple_slug", F.explode("aliases").alias("alias"))
    with_md = F.when(F.col("alias").endswith(".md"), F.col("alias")).otherwise(F.concat(F.col("alias"), F.lit(".md")))
    raw_slug = tx.slugify_path(with_md)
    relative = F.col("alias").startswith("./") | F.col("alias").startswith("../")
    folder = F.when(F.col("simple_slug") == "/", F.array().cast("array<string>")) \
              .when(F.col("simple_slug").endswith("/"),
                    F.split(F.regexp_replace(F.col("simple_slug"), "/$", ""), "/")) \
              .otherwise(_folder_segments(F.col("simple_slug")))
    resolved = F.array_join(resolve_segments(folder, _segments(raw_slug)), "/")
    alias_rows = aliases.select(F.when(relative, resolved).otherwise(raw_slug).alias("alias_slug"),
                                "slug", "simple_slug")
    perma = pub.filter(F.col("permalink") != "").select(
        F.col("permalink").alias("alias_slug"), "slug", "simple_slug")
    return alias_rows.unionByName(perma).distinct()


def resolve_segments(start: Column, segments: Column) -> Column:
    """Walk ``segments`` from the folder ``start``: '..' goes up (never above the
    root), '.' and empty segments stay put, others are appended."""
    def step(acc, seg):
        up = F.when(F.size(acc) > 0, F.slice(acc, F.lit(1), F.size(acc) - 1)).otherwise(acc)
        return (F.when(seg == "..", up)
                .when((seg == ".") | (seg == ""), acc)
                .otherwise(F.concat(acc, F.array(seg))))
    return F.aggregate(segments, start, step)


def alias_redirects(pub: DataFrame) -> DataFrame:
    """Each alias and permalink mapped to its note with a relative redirect href."""
    table = alias_table(pub)
    levels = F.size(_segments(F.col("alias_slug"))) - 1
    prefix = F.when(levels <= 0, F.lit(".")).otherwise(
        F.array_join(F.array_repeat(F.lit(".."), levels), "/"))
    target = F.when(F.col("simple_slug") == "/", F.lit("")).otherwise(F.col("simple_slug"))
    return table.select("alias_slug", "slug", F.concat(prefix, F.lit("/"), target).alias("href"))


def known_slugs(listing: DataFrame, pub: DataFrame) -> DataFrame:
    """Slugs a link may point at: every listed file plus alias slugs and permalinks."""
    return (listing.select("slug")
            .unionByName(alias_table(pub).select(F.col("alias_slug").alias("slug")))
            .distinct())


def internal_links(links: DataFrame, pub: DataFrame) -> DataFrame:
    """Internal link rows of published notes, with the linking note's slugs."""
    return (links.filter(F.col("class") == "internal")
            .join(pub.select("path", "slug", "simple_slug"), "path"))


def resolve_links(links: DataFrame, known: DataFrame | None, strategy: str,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Distinct (path, target) with targets in simple form, for one resolution strategy.

    ``links`` carries path, slug and target. ``shortest`` takes the only known slug
    whose final segment equals a one-segment link, else reads the link from the root;
    ``absolute`` reads from the root; ``relative`` walks from the linking note's folder.
    ``keep`` columns are carried per link (then rows are per link, not distinct).
    """
    decoded = _segments(tx.uri_decode(F.col("target")))
    if strategy == "relative":
        walked = resolve_segments(_folder_segments(F.col("slug")), F.transform(
            decoded, lambda s: F.when(s.isin("..", ".", ""), s).otherwise(tx.slug_text(s))))
        slug = tx.slugify_path(F.array_join(walked, "/"))
        return _finish(links.select("path", *keep, tx.simple_slug(slug).alias("target")), keep)
    kept = F.filter(decoded, lambda s: ~s.isin("", ".", ".."))
    base = links.select("path", *keep, tx.slugify_path(F.array_join(kept, "/")).alias("_slug"),
                        F.exists(decoded, lambda s: s == "..").alias("_up"))
    if strategy == "absolute":
        return _finish(base.select("path", *keep, tx.simple_slug(F.col("_slug")).alias("target")), keep)
    if strategy != "shortest":
        raise ValueError(f"unknown strategy {strategy}")
    unique_names = (known.select("slug", F.element_at(_segments(F.col("slug")), -1).alias("_name"))
                    .groupBy("_name").agg(F.count(F.lit(1)).alias("_n"), F.min("slug").alias("_only"))
                    .filter(F.col("_n") == 1).select("_name", "_only"))
    one_segment = ~F.col("_up") & ~F.col("_slug").contains("/")
    joined = base.join(unique_names, one_segment & (F.col("_slug") == F.col("_name")), "left")
    target = F.coalesce(F.col("_only"), F.col("_slug"))
    return _finish(joined.select("path", *keep, tx.simple_slug(target).alias("target")), keep)


def _finish(df: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    return df if keep else df.distinct()


def broken_links(links: DataFrame, known: DataFrame) -> DataFrame:
    """Wiki links (embeds included) whose slugged target is not a known slug."""
    wiki = links.filter(F.col("kind") == "wiki").withColumn("target_slug", tx.slugify_path(F.col("target")))
    return wiki.join(known, wiki["target_slug"] == known["slug"], "left_anti") \
               .select("path", "pos", "target", "target_slug")


def backlinks(pub: DataFrame, targets: DataFrame) -> DataFrame:
    """(slug, source_slug, source_title): published notes linking to each published note.

    Notes that share a slug count one by one, so a pair of slugs can repeat.
    """
    sources = pub.select("path", F.col("slug").alias("source_slug"), F.col("title").alias("source_title"))
    notes = pub.select("slug", F.col("simple_slug").alias("target"))
    return (targets.join(sources, "path").join(notes, "target")
            .select("slug", "source_slug", "source_title"))


def graph_edges(pub: DataFrame, targets: DataFrame, tags: DataFrame, show_tags: bool = True,
                remove_tags: tuple[str, ...] = ()) -> DataFrame:
    """Link edges between published notes plus note-to-tag edges, distinct.

    ``show_tags`` switches the tag edges off; ``remove_tags`` drops edges to those tags.
    """
    src = pub.select("path", F.col("simple_slug").alias("source"))
    published_targets = pub.select(F.col("simple_slug").alias("target"))
    links = (targets.join(src, "path").join(published_targets, "target", "left_semi")
             .select("source", "target", F.lit("link").alias("kind")))
    tag_edges = (tags.select("path", "tag").join(src, "path")
                 .select("source", F.concat(F.lit("tags/"), F.col("tag")).alias("target"),
                         F.lit("tag").alias("kind")))
    if not show_tags:
        return links.distinct()
    if remove_tags:
        tag_edges = tag_edges.filter(~F.col("target").isin(*[f"tags/{t}" for t in remove_tags]))
    return links.unionByName(tag_edges).distinct()


def node_degree(edges: DataFrame) -> DataFrame:
    """Edges touching each node (a self-loop once) and the drawn radius 2 + sqrt(degree)."""
    ends = edges.select(F.explode(F.array_distinct(F.array("source", "target"))).alias("node"))
    return (ends.groupBy("node").agg(F.count(F.lit(1)).alias("degree"))
            .withColumn("radius", F.lit(2.0) + F.sqrt(F.col("degree"))))


def neighbourhood(edges: DataFrame, seed: str, depth: int) -> DataFrame:
    """Nodes within ``depth`` undirected hops of ``seed`` with their hop count.

    Breadth-first: each hop joins the frontier to the edge list and anti-joins the
    nodes already reached, so a hub is expanded once at its least hop count. Each
    hop's result is checkpointed to cut lineage. A negative depth walks until no new
    node appears. A seed that is not a node yields the seed alone.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    undirected = (edges.select(F.col("source").alias("a"), F.col("target").alias("b"))
                  .unionByName(edges.select(F.col("target").alias("a"), F.col("source").alias("b")))
                  .filter(F.col("a") != F.col("b")).distinct().checkpoint())
    reached = spark.createDataFrame([(seed, 0)], "node string, hops int")
    frontier = reached.select(F.col("node").alias("a"))
    hop = 0
    while depth < 0 or hop < depth:
        hop += 1
        nxt = (frontier.join(undirected, "a").select(F.col("b").alias("node")).distinct()
               .join(reached, "node", "left_anti").checkpoint())
        if nxt.isEmpty():
            break
        reached = reached.unionByName(nxt.select("node", F.lit(hop).alias("hops"))).checkpoint()
        frontier = nxt.select(F.col("node").alias("a"))
    return reached


def orphans(pub: DataFrame, edges: DataFrame) -> DataFrame:
    """Published notes that are neither source nor target of a non-self link edge."""
    links = edges.filter((F.col("kind") == "link") & (F.col("source") != F.col("target")))
    touched = links.select(F.col("source").alias("simple_slug")).unionByName(
        links.select(F.col("target").alias("simple_slug")))
    return pub.join(touched, "simple_slug", "left_anti").select("slug")

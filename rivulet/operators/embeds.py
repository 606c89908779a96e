"""Embed resolution: fill ``![[target]]``, ``![[target#heading]]`` and ``![[target#^block]]``.

Only headings and block ids of the target bodies become rows. A section runs from its
heading to the next heading of the same or a higher level: one window, from the last heading
up, keeps for every level L the nearest heading of level <= L, so no pairs of headings are
formed and each body is read once. Its text is then cut from the target's body. A block is the first line ending
in its ``^id``. Code is part of the text, but holds no headings or blocks. Resolution is
text only; a target or anchor that does not exist stays unresolved. Embeds inside embedded
text are filled in rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions import text as tx
from rivulet.operators.notes import anchor_of
from rivulet.session import checkpoint_root

HEADING = r"^(#{1,6})[ \t]+(.*?)[ \t]*#*[ \t]*$"
EMBED = r"!\[\[([^\[\]|#]*)(#[^\[\]|]*)?(?:\|[^\[\]]*)?\]\]"
BLOCK_ID = r"[ \t]\^([A-Za-z0-9-]+)[ \t]*$"


def lines_of(body: Column) -> Column:
    return F.split(body, r"\r?\n")


def body_marks(targets: DataFrame) -> DataFrame:
    """(simple_slug, idx, line, level, anchor, block) for every heading and block line outside code."""
    lines = targets.select("simple_slug", F.posexplode(lines_of(F.col("body"))).alias("idx", "line"))
    fence = F.col("line").startswith("```")
    lines = lines.filter(fence | F.col("line").rlike(HEADING) | F.col("line").rlike(BLOCK_ID))
    note = Window.partitionBy("simple_slug")
    before = F.count_if(fence).over(note.orderBy("idx"))
    in_code = fence | ((before % 2 == 1) & (before < F.count_if(fence).over(note)))
    level = F.length(F.regexp_extract("line", HEADING, 1))
    return lines.withColumn("_code", in_code).filter(~F.col("_code")).select(
        "simple_slug", "idx", "line",
        F.when(level > 0, level).alias("level"),
        F.when(level > 0, anchor_of(F.regexp_extract("line", HEADING, 2))).alias("anchor"),
        F.when(F.col("line").rlike(BLOCK_ID), F.regexp_extract("line", BLOCK_ID, 1)).alias("block"))


def with_section_ends(marks: DataFrame) -> DataFrame:
    """Add ``end`` to every heading: the index of the next heading of the same or a higher level, null if there is none."""
    below = Window.partitionBy("simple_slug").orderBy(F.desc("idx")).rowsBetween(Window.unboundedPreceding, -1)
    ends = [F.last(F.when(F.col("level") <= level, F.col("idx")), ignorenulls=True).over(below) for level in range(1, 7)]
    return marks.withColumn("end", F.get(F.array(*ends), F.col("level") - 1))


def anchor_key(anchor: Column) -> Column:
    """What an anchor is looked up by: ``^id`` for a block, else the heading's anchor."""
    return F.when(anchor.startswith("^"), anchor).otherwise(anchor_of(anchor))


def anchor_places(marks: DataFrame) -> DataFrame:
    """(target_slug, _key, start, end, line) of every heading and block; of equal ones the first."""
    none = lambda kind: F.lit(None).cast(kind)
    heading = F.struct(F.col("anchor").alias("_key"), F.col("idx").alias("start"), "end", none("string").alias("line"))
    block = F.struct(F.concat(F.lit("^"), "block").alias("_key"), F.col("idx").alias("start"), none("int").alias("end"), "line")
    places = with_section_ends(marks).select(F.col("simple_slug").alias("target_slug"), F.explode(F.array(heading, block)).alias("p"))
    return (places.filter("p._key is not null").groupBy("target_slug", "p._key")
            .agg(F.min(F.struct("p.start", "p.end", "p.line")).alias("m")).select("target_slug", "_key", "m.*"))


def resolve_embeds(embeds: DataFrame, targets: DataFrame) -> DataFrame:
    """Fill embeds ``(path, pos, target_slug, anchor)`` from target notes ``(simple_slug, body)``.

    Output: path, pos, target_slug, anchor, kind ('document', 'section', 'block' or
    'unresolved') and content.
    """
    places = anchor_places(body_marks(targets))
    whole = targets.select(F.col("simple_slug").alias("target_slug"), F.col("body").alias("_doc"))
    out = (embeds.withColumn("_key", anchor_key(F.col("anchor")))
           .join(places, ["target_slug", "_key"], "left").join(whole, "target_slug", "left"))
    lines = lines_of(F.col("_doc"))
    section = F.array_join(F.slice(lines, F.col("start") + 1, F.coalesce("end", F.size(lines)) - F.col("start")), "\n")
    is_block = F.col("anchor").startswith("^")
    content = (F.when(F.col("anchor").isNull(), F.col("_doc"))
               .when(F.col("start").isNull(), F.lit(None).cast("string"))
               .when(is_block, F.regexp_replace("line", BLOCK_ID, "")).otherwise(section))
    kind = (F.when(content.isNull(), "unresolved").when(F.col("anchor").isNull(), "document")
            .when(is_block, "block").otherwise("section"))
    return out.select("path", "pos", "target_slug", "anchor", kind.alias("kind"), content.alias("content"))


def expand_nested(filled: DataFrame, marks: DataFrame) -> DataFrame:
    """Fill the embeds inside embedded text, and those inside them, to any depth.

    ``filled`` comes from :func:`resolve_embeds`; ``marks`` tells where the embeds of each note lead:
    (simple_slug, target, anchor, target_slug), with ``target`` as written. Every piece of text is put
    together once, as soon as all pieces in it are complete, so there are as many rounds as levels. What
    then remains embeds itself in the end: there the embeds that close the circle stay as written.
    """
    checkpoint_root(filled.sparkSession)
    key = lambda slug, anchor: F.to_json(F.array(slug, F.coalesce(anchor, F.lit(""))))
    filled = filled.withColumn("_piece", key(F.col("target_slug"), F.col("anchor"))).checkpoint()
    pieces = filled.filter("content is not null").groupBy("_piece", "target_slug").agg(F.min("content").alias("text"))
    mark = F.get(F.regexp_extract_all("text", F.lit(EMBED), 0), F.col("i"))
    parts = (pieces.select("_piece", "target_slug", "text", F.posexplode(F.split("text", EMBED)).alias("i", "before"))
             .select("_piece", F.col("target_slug").alias("simple_slug"), "i", "before", F.coalesce(mark, F.lit("")).alias("mark")))
    named = parts.select("*", F.trim(F.regexp_extract("mark", EMBED, 1)).alias("target"),
                         F.regexp_replace(F.regexp_extract("mark", EMBED, 2), "^#+", "").alias("anchor"))
    leads = marks.select("simple_slug", "target", F.coalesce("anchor", F.lit("")).alias("anchor"), key(F.col("target_slug"), F.col("anchor")).alias("inner"))
    known = pieces.select(F.col("_piece").alias("inner"))
    parts = (named.join(leads.distinct().join(known, "inner", "left_semi"), ["simple_slug", "target", "anchor"], "left")
             .select("_piece", "i", "before", "mark", "inner").checkpoint())

    def joined(rows: DataFrame) -> DataFrame:
        both = F.concat("before", F.coalesce("inner_text", "mark"))
        whole = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("i", both.alias("t")))), lambda p: p["t"]), "")
        return rows.groupBy("_piece").agg(whole.alias("full"), F.count_if(F.col("inner").isNotNull() & F.col("inner_text").isNull()).alias("missing"))

    done = filled.sparkSession.createDataFrame([], "_piece string, full string")
    while True:
        texts = done.select(F.col("_piece").alias("inner"), F.col("full").alias("inner_text"))
        rest = joined(parts.join(done, "_piece", "left_anti").join(texts, "inner", "left")).checkpoint()
        complete = rest.filter("missing = 0").select("_piece", "full")
        if complete.isEmpty():
            break
        done = done.unionByName(complete)
    # Only the places of the embeds go through the join: a text may be embedded in very many notes.
    return (filled.drop("content").join(done.unionByName(rest.select("_piece", "full")), "_piece", "left")
            .select("path", "pos", "target_slug", "anchor", "kind", F.col("full").alias("content")))


def broken_anchors(links: DataFrame, targets: DataFrame) -> DataFrame:
    """Links ``(path, pos, kind, target_slug, anchor)`` to a target note that lacks the heading or block."""
    anchor = F.when(F.col("kind") == "markdown", tx.uri_decode(F.col("anchor"))).otherwise(F.col("anchor"))
    reaching = links.filter(F.col("anchor").isNotNull()).join(
        targets.select(F.col("simple_slug").alias("target_slug")), "target_slug", "left_semi")
    return (reaching.withColumn("_key", anchor_key(anchor))
            .join(anchor_places(body_marks(targets)), ["target_slug", "_key"], "left_anti")
            .select("path", "pos", "target_slug", "anchor"))

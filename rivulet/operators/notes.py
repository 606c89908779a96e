"""Per-note metadata of a notes corpus: keys, front matter, body, tags, links, dates.

Input is a corpus table ``(path, raw, mtime)``. ``notes_frame`` adds every derived
column lazily; downstream jobs select what they need and Catalyst prunes the rest.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions import text as tx
from rivulet.functions.dates import ts_literal

# Folders left out of the corpus listing: a path is ignored when any segment matches.
IGNORE_SEGMENTS = ("private", "templates", ".obsidian")
# Front-matter key synonyms, first present wins.
CREATED_KEYS = ("created", "date")
MODIFIED_KEYS = ("modified", "lastmod", "updated", "last-modified")
PUBLISHED_KEYS = ("published", "publishDate", "date")
# Reading speed for the reading-time estimate, in words per minute.
WORDS_PER_MINUTE = 200
# Date-time layouts accepted in front matter (read as UTC unless an offset is given).
DATE_LAYOUTS = ("yyyy-MM-dd'T'HH:mm[:ss][.SSSSSS][XXX]", "yyyy-MM-dd HH:mm[:ss][.SSSSSS][XXX]", "yyyy-MM-dd")
# Marks that stand for a piece of code while markup is removed; Unicode reserves them for such uses.
CODE_START, CODE_END = "\ufdd0", "\ufdd1"
CODE = r"(?m)^[ \t]*```[^\n]*\n[\s\S]*?^[ \t]*```[ \t]*$|(`+)[^`\n](?:[^\n]*?[^`\n])?\1(?!`)"


def with_keys(files: DataFrame) -> DataFrame:
    """Add ``slug`` and ``simple_slug`` to a table with a ``path`` column."""
    slug = tx.slugify_path(F.col("path"))
    return files.withColumn("slug", slug).withColumn("simple_slug", tx.simple_slug(F.col("slug")))


def corpus_listing(files: DataFrame, ignore: Sequence[str] = IGNORE_SEGMENTS) -> DataFrame:
    """Every file minus ignored folders, with its slug and whether it is a note."""
    segments = F.split(F.col("path"), "/")
    ignored = F.exists(segments, lambda s: s.isin(*ignore))
    return (with_keys(files.filter(~ignored))
            .withColumn("is_note", F.col("path").endswith(".md"))
            .withColumn("has_text", F.col("raw").isNotNull()))


def notes_frame(files: DataFrame) -> DataFrame:
    """Markdown notes with front matter lifted into columns and the body without comments.

    Columns added: slug, simple_slug, fm (entries), body, title, tags, aliases,
    permalink, description, inline_tags, is_draft, is_publish, toc_enabled.
    """
    notes = with_keys(files.filter(F.col("path").endswith(".md")))
    raw = F.coalesce(F.col("raw"), F.lit(""))
    notes = notes.withColumns({
        "fm": tx.fm_entries(F.coalesce(tx.front_matter_block(raw), F.lit(""))),
        "body": tx.without_comments(tx.body_text(raw)),
    })
    fm = F.col("fm")
    title = tx.fm_value(fm, "title")
    tags = tx.fm_first_list(fm, "tags", "tag")
    slugged = F.transform(F.filter(tags, lambda t: t != ""), lambda t: tx.slug_tag(t))
    draft = tx.fm_get(fm, "draft")
    draft_true = (draft["value"] == "true") | (~draft["quoted"] & draft["value"].isin("True", "TRUE"))
    toc = tx.fm_get(fm, "enableToc")
    publish = tx.fm_get(fm, "publish")
    publish_true = (publish["value"] == "true") | (~publish["quoted"] & publish["value"].isin("True", "TRUE"))
    return notes.withColumns({
        "title": F.coalesce(F.when(title != "", title), tx.file_stem(F.col("path"))),
        "tags": F.array_distinct(slugged),
        "aliases": tx.fm_first_list(fm, "aliases", "alias"),
        "permalink": tx.fm_value(fm, "permalink"),
        "description": tx.fm_value(fm, "description"),
        "inline_tags": F.transform(tx.inline_tags(tx.masked_body(F.col("body"))), lambda t: tx.slug_tag(t)),
        "is_draft": F.coalesce(draft_true, F.lit(False)),
        "is_publish": F.coalesce(publish_true, F.lit(False)),
        "toc_enabled": ~F.coalesce(toc["value"].isin("false", "False", "FALSE") & ~toc["quoted"], F.lit(False)),
    })


def published(notes: DataFrame, explicit: bool = False) -> DataFrame:
    """Notes that are not drafts (``draft: true`` or ``draft: "true"``).

    With ``explicit`` (opt-in publishing) a note must also say ``publish: true``;
    both filters apply together.
    """
    kept = notes.filter(~F.col("is_draft"))
    return kept.filter(F.col("is_publish")) if explicit else kept


# ---------------------------------------------------------------- tags

def note_tags(notes: DataFrame) -> DataFrame:
    """Distinct (path, tag) from front matter and inline #tags, with the tag's source."""
    fm_tags = F.coalesce(F.col("tags"), F.array().cast("array<string>"))
    rows = notes.select("path", fm_tags.alias("_fm"), F.array_distinct(F.concat(fm_tags, "inline_tags")).alias("_all"))
    return rows.select("path", F.explode("_all").alias("tag"), "_fm").select(
        "path", "tag",
        F.when(F.array_contains("_fm", F.col("tag")), "frontmatter").otherwise("inline").alias("source"))


# ---------------------------------------------------------------- links

def note_links(notes: DataFrame) -> DataFrame:
    """Every link occurrence of note bodies: wiki links, embeds, Markdown links, URLs."""
    found = notes.select("path", F.posexplode(tx.link_occurrences(tx.masked_body(F.col("body")))).alias("_i", "m"))
    m = F.col("m")
    kind = F.when(m["wmark"] != "", "wiki").when(m["mmark"] != "", "markdown").otherwise("url")
    dest = F.when(m["mmark"] != "", m["mdest"]).otherwise(m["url"])
    dest_target = F.regexp_extract(dest, r"^([^#]*)", 1)
    dest_anchor = F.when(dest.contains("#"), F.regexp_extract(dest, r"^[^#]*#+(.*)$", 1))
    wiki_anchor = F.when(m["wanchor"] != "", F.regexp_replace(m["wanchor"], r"^#+", ""))
    target = F.trim(F.when(kind == "wiki", m["wtarget"]).otherwise(dest_target))
    anchor = F.when(kind == "wiki", wiki_anchor).otherwise(dest_anchor)
    alias = (F.when(kind == "wiki", F.when(m["walias"] != "", F.regexp_replace(m["walias"], r"^\\?\|", "")))
             .when(kind == "markdown", m["mtext"]))
    embed = (m["wbang"] == "!") | (m["mbang"] == "!")
    out = found.select("path", (F.col("_i") + 1).cast("int").alias("pos"), kind.alias("kind"),
                       embed.alias("is_embed"), target.alias("target"), anchor.alias("anchor"),
                       alias.alias("alias"))
    cls = (F.when(F.col("target").rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), "external")
           .when((F.col("target") == "") & F.col("anchor").isNotNull(), "same-page")
           .otherwise("internal"))
    return out.withColumn("class", cls)


# ---------------------------------------------------------------- dates

def _candidate(fm: Column, keys: Sequence[str]) -> Column:
    """First present, non-empty value among keys; a bare 0 counts as absent."""
    vals = []
    for k in keys:
        v = tx.fm_value(fm, k)
        vals.append(F.when((v != "") & ~((v == "0") & ~tx.fm_get(fm, k)["quoted"]), v))
    return F.coalesce(*vals)


def parse_note_time(text: Column) -> Column:
    """Front-matter date text as a UTC timestamp; null when it does not parse."""
    t = F.regexp_replace(F.trim(text), r"(:\d{2}\.\d{6})\d+", "$1")  # finer than a timestamp holds
    t = F.regexp_replace(t, r"(:\d{2}(?:\.\d+)?) ?([+-]\d{2}):?(\d{2})$", "$1$2:$3")
    t = F.regexp_replace(t, r"(:\d{2}(?:\.\d+)?) ?([+-]\d{2})$", "$1$2:00")
    return F.coalesce(*[F.try_to_timestamp(t, F.lit(f)) for f in DATE_LAYOUTS])


def _or_run_time(ts: Column, run_ts: dt.datetime) -> Column:
    epoch = F.lit("1970-01-01T00:00:00Z").cast("timestamp")
    return F.when(ts.isNull() | (ts == epoch), ts_literal(run_ts)).otherwise(ts)


def note_dates(notes: DataFrame, history: DataFrame | None, run_ts: dt.datetime) -> DataFrame:
    """Created, modified and published time: front matter, then history, then file time."""
    fm = F.col("fm")
    created_fm = _candidate(fm, CREATED_KEYS)
    modified_fm = _candidate(fm, MODIFIED_KEYS)
    published_fm = _candidate(fm, PUBLISHED_KEYS)
    base = notes.select("path", "mtime", created_fm.alias("_c"), modified_fm.alias("_m"),
                        published_fm.alias("_p"))
    if history is not None:
        latest = history.groupBy("path").agg(F.max("committed_at").alias("_h"))
        base = base.join(latest, "path", "left")
    else:
        base = base.withColumn("_h", F.lit(None).cast("timestamp"))
    created = F.when(F.col("_c").isNotNull(), parse_note_time(F.col("_c"))).otherwise(F.col("mtime"))
    modified = (F.when(F.col("_m").isNotNull(), parse_note_time(F.col("_m")))
                .when(F.col("_c").isNotNull(), parse_note_time(F.col("_c")))
                .otherwise(F.coalesce(F.col("_h"), F.col("mtime"))))
    published_at = F.when(F.col("_p").isNotNull(), parse_note_time(F.col("_p")))
    return base.select("path", _or_run_time(created, run_ts).alias("created"),
                       _or_run_time(modified, run_ts).alias("modified"),
                       _or_run_time(published_at, run_ts).alias("published"))


# ---------------------------------------------------------------- outline and text

def headings(notes: DataFrame) -> DataFrame:
    """All ATX headings of masked bodies: (path, idx, level, text), idx from 0."""
    pattern = r"(?m)^(#{1,6})[ \t]+([^\r\n]*)$"
    found = F.regexp_extract_all(tx.masked_body(F.col("body")), F.lit(pattern), 0)
    parts = F.transform(found, lambda h: F.struct(F.regexp_extract(h, r"^(#{1,6})", 1).alias("l"),
                                                  F.regexp_extract(h, r"^#{1,6}[ \t]+(.*)$", 1).alias("t")))
    rows = notes.select("path", "toc_enabled", F.posexplode(parts).alias("idx", "h"))
    clean = F.trim(F.regexp_replace(F.trim(F.col("h.t")), r"[ \t]*#+$", ""))
    return rows.select("path", "toc_enabled", "idx", F.length("h.l").alias("level"), clean.alias("text"))


def anchor_of(text: Column) -> Column:
    """Heading anchor: lower case, only letters, digits, marks, '-', '_' and spaces, spaces to '-'."""
    kept = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\p{M}_ -]", "")
    return F.replace(kept, F.lit(" "), F.lit("-"))


def outline(notes: DataFrame, max_depth: int = 3, min_entries: int = 1) -> DataFrame:
    """Table of contents rows: kept headings with rebased depth and unique anchors."""
    from pyspark.sql import Window
    hs = headings(notes).withColumn("anchor0", anchor_of(F.col("text")))
    repeat = F.row_number().over(Window.partitionBy("path", "anchor0").orderBy("idx")) - 1
    hs = hs.withColumn("anchor", F.when(repeat == 0, F.col("anchor0"))
                       .otherwise(F.concat(F.col("anchor0"), F.lit("-"), repeat.cast("string"))))
    kept = hs.filter((F.col("level") <= max_depth) & F.col("toc_enabled"))
    per_note = Window.partitionBy("path")
    kept = kept.withColumns({"_n": F.count(F.lit(1)).over(per_note),
                             "_min": F.min("level").over(per_note)})
    pos = F.row_number().over(Window.partitionBy("path").orderBy("idx"))
    return (kept.filter(F.col("_n") > min_entries)
            .select("path", pos.cast("int").alias("pos"), (F.col("level") - F.col("_min")).cast("int").alias("depth"),
                    "text", "anchor"))


def _code_aside(body: Column) -> tuple[Column, Column]:
    """The body with a numbered mark for each piece of code, and the pieces without their fences."""
    clean = F.regexp_replace(body, f"[{CODE_START}{CODE_END}]", "")
    pieces = F.transform(F.regexp_extract_all(clean, F.lit(CODE), 0), lambda code: F.when(
        F.ltrim(code).startswith("```") & code.contains("\n"), F.regexp_replace(code, r"^[^\n]*\n|[^\n]*$", ""))
        .otherwise(F.regexp_replace(code, r"^`+|`+$", "")))
    parts = F.split(F.regexp_replace(clean, CODE, CODE_START), CODE_START)
    marked = F.transform(parts, lambda part, i: F.when(i == 0, part).otherwise(
        F.concat(F.lit(CODE_START), (i - 1).cast("string"), F.lit(CODE_END), part)))
    return F.array_join(marked, ""), pieces


def _code_back(text: Column, pieces: Column) -> Column:
    """Put each piece of code in the place of its mark."""
    parts = F.transform(F.split(text, CODE_START), lambda part, i: F.when(i == 0, part).otherwise(F.concat(
        F.get(pieces, F.substring_index(part, CODE_END, 1).try_cast("int")), F.substring_index(part, CODE_END, -1))))
    return F.array_join(parts, "")


def without_markup(body: Column) -> Column:
    """Text of a Markdown body as a reader sees it; code stays as written, without its fences."""
    t, code = _code_aside(body)
    t = F.regexp_replace(t, r"!?\[\[([^\[\]|#]*)(#[^\[\]|]*)?\|([^\[\]]*)\]\]", "$3")
    t = F.regexp_replace(t, r"!?\[\[([^\[\]|#]*)(#[^\[\]|]*)?\]\]", "$1")
    t = F.regexp_replace(t, r"!?\[([^\[\]]*)\]\([^()]*\)", "$1")
    t = F.regexp_replace(t, r"(?m)^[ \t]*([-*_])(?:[ \t]*\1){2,}[ \t]*$", "")
    t = F.regexp_replace(t, r"(?m)^[ \t]*(?:[-*+]|\d{1,9}[.)])[ \t]+(?:\[[ xX]\][ \t]+)?|^#{1,6}[ \t]+", "")
    t = F.regexp_replace(t, r"(?m)[ \t]\^[A-Za-z0-9-]+$", "")
    t = F.regexp_replace(t, r"</?[A-Za-z][^<>\n]*>|<!--[\s\S]*?-->", "")
    for _ in range(3):  # emphasis can stand in emphasis; a mark without its partner is text
        t = F.regexp_replace(t, r"(?<![\p{L}\p{N}*_~/])(\*{1,3}|_{1,3}|~~)(?=[^\s*_~]|[*_~]+[^\s*_~])([^\n]*?\S)\1(?![\p{L}\p{N}*_~])", "$2")
    t = F.regexp_replace(t, r"https?://([^\s/]+)(/[^\s?#]*)?[^\s]*", "$1$2")
    return _code_back(t, code)


def plain_text(notes: DataFrame) -> DataFrame:
    """Plain text of each note: markup removed, HTML-escaped, with word count and minutes."""
    t = without_markup(F.col("body"))
    t = F.trim(F.regexp_replace(t, r"\s+", " "))
    escaped = t
    for char, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#039;")):
        escaped = F.replace(escaped, F.lit(char), F.lit(entity))
    words = F.when(t == "", F.lit(0)).otherwise(F.size(F.split(t, " ")))
    return notes.select("path", escaped.alias("text"), t.alias("content"), words.cast("long").alias("words"),
                        F.ceil(words / F.lit(float(WORDS_PER_MINUTE))).cast("long").alias("minutes"))


def excerpt(notes: DataFrame, target: int = 150, cap: int = 300) -> DataFrame:
    """Description: the stated one, else whole leading sentences up to ``target`` chars.

    Sentences are taken while the running length stays within ``target`` (always at
    least one); the result is cut at ``cap`` characters with '...'.
    """
    text = plain_text(notes).select("path", "text")
    sentences = F.regexp_extract_all(F.col("text"), F.lit(r"(?s).+?(?:[.!?]+(?=\s|$)\s*|$)"), 0)
    joined = F.aggregate(
        sentences, F.struct(F.lit("").alias("acc"), F.lit(False).alias("stop")),
        lambda st, s: F.when(st["stop"], st).when(
            (F.length(st["acc"]) == 0) | (F.length(st["acc"]) + F.length(s) <= target),
            F.struct(F.concat(st["acc"], s).alias("acc"), F.lit(False).alias("stop")))
        .otherwise(F.struct(st["acc"].alias("acc"), F.lit(True).alias("stop"))),
        lambda st: F.trim(st["acc"]))
    cut = F.when(F.length(joined) > cap, F.concat(F.substring(joined, 1, cap), F.lit("..."))).otherwise(joined)
    stated = notes.select("path", "description")
    return (text.join(stated, "path")
            .select("path", F.coalesce(F.col("description"), cut).alias("description"),
                    F.col("description").isNotNull().alias("stated")))

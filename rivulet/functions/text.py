"""Column expressions for note files: slugs, flat front matter, body masking, links, tags.

Everything is a built-in Spark expression (regular expressions, higher-order array
functions), so corpus jobs run inside the JVM. The supported syntax is deliberately
narrow: flat YAML front matter, ``%%comments%%``, fenced and inline code, wiki links,
Markdown links, bare URLs, ``#tags`` and ATX headings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Front matter: a first line '---', then everything up to the next line '---'.
FRONT_MATTER = r"\A---[ \t]*\r?\n([\s\S]*?)\r?\n---[ \t]*(?:\r?\n|\z)"
FRONT_MATTER_EMPTY = r"\A---[ \t]*\r?\n---[ \t]*(?:\r?\n|\z)"
# One flat entry: key, inline value, and any following dash-list lines.
FM_ENTRY = r"(?m)^([^\s:#-][^:\r\n]*):[ \t]*([^\r\n]*)((?:\r?\n[ \t]+-[^\r\n]*|\r?\n-[ \t][^\r\n]*)*)"
# Link syntax in note bodies (wiki link, Markdown link, bare URL), in one alternation
# so occurrences come out in text order.
WIKI = r"(!?)(\[\[)([^\[\]|#\\]+)?(#+[^\[\]|#\\]+)?(\\?\|[^\[\]#]*)?\]\]"
MARKDOWN = r"(!?)(\[)([^\[\]]*)\]\(([^()\s]*)\)"
BARE_URL = r"(https?://[^\s]*[^\s.,;:!?)])"
LINK_PATTERN = f"{WIKI}|{MARKDOWN}|{BARE_URL}"
# Inline tags: '#' at a line start or after a space, then word segments split by '/'.
TAG_CHARS = r"[\p{L}\p{M}\p{N}_-]"
INLINE_TAG = rf"(?m)(?:^|(?<= ))#({TAG_CHARS}+(?:/{TAG_CHARS}+)*)"
# Characters encodeURI leaves alone besides ASCII letters and digits.
URI_KEEP = {"%21": "!", "%7E": "~", "%27": "'", "%28": "(", "%29": ")", "%3B": ";", "%2F": "/",
            "%3F": "?", "%3A": ":", "%40": "@", "%26": "&", "%3D": "=", "%2B": "+", "%24": "$",
            "%2C": ",", "%23": "#"}


# ---------------------------------------------------------------- slugs

def slug_text(text: Column) -> Column:
    """Per-segment slug rules: white space to '-', '&' to '-and-', '%' to '-percent',
    '?' and '#' deleted. '/' is untouched, so it applies to whole paths too."""
    out = F.regexp_replace(text, r"(?U)\s", "-")
    out = F.replace(out, F.lit("&"), F.lit("-and-"))
    out = F.replace(out, F.lit("%"), F.lit("-percent"))
    return F.regexp_replace(out, r"[?#]", "")


def slugify_path(path: Column) -> Column:
    """The URL key of a file path; '.md' and '.html' extensions are dropped, others kept."""
    trimmed = F.regexp_replace(F.regexp_replace(path, r"^/", ""), r"/$", "")
    ext = F.regexp_extract(trimmed, r"(\.[A-Za-z0-9]+)$", 1)
    stem = F.regexp_replace(trimmed, r"\.[A-Za-z0-9]+$", "")
    kept = F.when(ext.isin(".md", ".html"), F.lit("")).otherwise(ext)
    slug = F.concat(slug_text(stem), kept)
    return F.regexp_replace(slug, r"_index$", "index")


def simple_slug(slug: Column) -> Column:
    """Drop a final 'index' segment (keeping the '/'), then a leading '/'; '' becomes '/'."""
    cut = F.when(slug == "index", F.lit("")).otherwise(F.regexp_replace(slug, r"/index$", "/"))
    out = F.regexp_replace(cut, r"^/", "")
    return F.when(out == "", F.lit("/")).otherwise(out)


def file_stem(path: Column) -> Column:
    """File name without directories and without a trailing '.md'."""
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    return F.regexp_replace(name, r"\.md$", "")


def uri_encode(text: Column) -> Column:
    """Percent-encode as UTF-8 every character outside A-Z a-z 0-9 and -_.!~*'();/?:@&=+$,#."""
    out = F.url_encode(text)
    out = F.replace(out, F.lit("+"), F.lit("%20"))
    for code, char in URI_KEEP.items():
        out = F.replace(out, F.lit(code), F.lit(char))
    return out


def uri_decode(text: Column) -> Column:
    """Percent-decode, keeping '+' as it is; malformed sequences leave the text unchanged."""
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


# ---------------------------------------------------------------- front matter

def front_matter_block(raw: Column) -> Column:
    """The front matter text, '' for an empty block, null without one."""
    block = F.regexp_extract(raw, FRONT_MATTER, 1)
    return (F.when(raw.rlike(FRONT_MATTER_EMPTY), F.lit(""))
            .when(raw.rlike(FRONT_MATTER), block))


def body_text(raw: Column) -> Column:
    """The text after the front matter (the whole text when there is none)."""
    stripped = F.regexp_replace(raw, FRONT_MATTER, "")
    return F.when(raw.rlike(FRONT_MATTER_EMPTY), F.regexp_replace(raw, FRONT_MATTER_EMPTY, "")) \
            .otherwise(stripped)


def without_comments(body: Column) -> Column:
    """Body without %%comments%%."""
    return F.regexp_replace(body, r"%%[\s\S]*?%%", "")


def masked_body(body: Column) -> Column:
    """Body without %%comments%% and with fenced blocks and inline code blanked out."""
    out = F.regexp_replace(body, r"%%[\s\S]*?%%", "")
    out = F.regexp_replace(out, r"(?m)^```[^\n]*\n[\s\S]*?^```[^\n]*$", "")
    return F.regexp_replace(out, r"`[^`\n]*`", "")


def fm_entries(block: Column) -> Column:
    """Array of (key, value, items, quoted) structs for a flat YAML block.

    ``value`` is the unquoted scalar text (null when empty); ``items`` is the list for
    flow lists ``[a, b]`` and dash lists, null for scalars.
    """
    keys = F.regexp_extract_all(block, F.lit(FM_ENTRY), 1)
    values = F.regexp_extract_all(block, F.lit(FM_ENTRY), 2)
    dashes = F.regexp_extract_all(block, F.lit(FM_ENTRY), 3)
    zipped = F.arrays_zip(keys.alias("k"), values.alias("v"), dashes.alias("d"))

    def entry(e):
        inline = F.trim(e["v"])
        dash_items = F.transform(
            F.filter(F.split(e["d"], r"\r?\n"), lambda s: F.trim(s) != ""),
            lambda s: _unquote(F.trim(F.regexp_replace(s, r"^[ \t]*-[ \t]*", ""))))
        flow = F.when(inline.rlike(r"^\[.*\]$"), F.transform(
            F.filter(F.split(F.regexp_replace(inline, r"^\[|\]$", ""), ","), lambda s: F.trim(s) != ""),
            lambda s: _unquote(F.trim(s))))
        items = F.when((inline == "") & (F.length(e["d"]) > 0), dash_items).otherwise(flow)
        text = F.when(~inline.isin("", "~", "null", "Null", "NULL"), _unquote(inline))
        quoted = inline.rlike(r"^([\"']).*\1$")
        return F.struct(F.trim(e["k"]).alias("key"), text.alias("value"), items.alias("items"),
                        quoted.alias("quoted"))

    return F.transform(zipped, entry)


def _unquote(text: Column) -> Column:
    return F.when(text.rlike(r"^\"(.*)\"$"), F.regexp_extract(text, r"^\"(.*)\"$", 1)) \
            .when(text.rlike(r"^'(.*)'$"), F.regexp_extract(text, r"^'(.*)'$", 1)) \
            .otherwise(text)


def fm_get(entries: Column, key: str) -> Column:
    """The first entry with that key, or null."""
    return F.try_element_at(F.filter(entries, lambda e: e["key"] == key), F.lit(1))


def fm_value(entries: Column, key: str) -> Column:
    """Scalar text of a key, null when absent or empty."""
    return fm_get(entries, key)["value"]


def fm_list(entries: Column, key: str) -> Column:
    """A list value: YAML list items, or a text split on ',' with pieces trimmed."""
    e = fm_get(entries, key)
    split = F.filter(F.transform(F.split(e["value"], ","), lambda s: F.trim(s)), lambda s: s != "")
    return F.when(e["items"].isNotNull(), e["items"]).when(e["value"].isNotNull(), split)


def fm_first_list(entries: Column, *keys: str) -> Column:
    return F.coalesce(*[fm_list(entries, k) for k in keys])


def slug_tag(tag: Column) -> Column:
    return slug_text(tag)


# ---------------------------------------------------------------- links and tags

def link_occurrences(body: Column) -> Column:
    """Array of link structs in text order (before classification).

    The link pattern scans each body once for whole matches; capture groups are then
    read from each short match, so long notes are not rescanned per group.
    """
    names = ["wbang", "wmark", "wtarget", "wanchor", "walias", "mbang", "mmark", "mtext", "mdest", "url"]
    matches = F.regexp_extract_all(body, F.lit(LINK_PATTERN), 0)
    return F.transform(matches, lambda m: F.struct(
        *[F.regexp_extract(m, LINK_PATTERN, i + 1).alias(n) for i, n in enumerate(names)]))


def inline_tags(body: Column) -> Column:
    """Inline tags of a masked body, without the ones made only of digits and '/'."""
    found = F.regexp_extract_all(body, F.lit(INLINE_TAG), 1)
    return F.filter(found, lambda t: ~t.rlike(r"^[0-9/]+$"))

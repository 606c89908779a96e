"""Reference SQL (DuckDB dialect) for the corpus queries whose output is exact text
rules, used to test ``rivulet.plans.site`` over the same tables."""

# Slug of every file: extension handling, per-segment replacements, '_index' rule.
SLUG_STEPS = r"""
WITH trimmed AS (
  SELECT path, raw, mtime, regexp_replace(regexp_replace(path, '^/', ''), '/$', '') AS p FROM note_files
), parts AS (
  SELECT *, regexp_extract(p, '(\.[A-Za-z0-9]+)$', 1) AS ext, regexp_replace(p, '\.[A-Za-z0-9]+$', '') AS stem
  FROM trimmed
), slugged AS (
  SELECT path, raw, mtime,
    regexp_replace(
      regexp_replace(replace(replace(regexp_replace(stem, '\s', '-', 'g'), '&', '-and-'), '%', '-percent'),
                     '[?#]', '', 'g')
      || CASE WHEN ext IN ('.md', '.html') THEN '' ELSE ext END,
      '_index$', 'index') AS slug
  FROM parts
), keyed AS (
  SELECT *, CASE WHEN s2 = '' THEN '/' ELSE s2 END AS simple_slug FROM (
    SELECT *, regexp_replace(CASE WHEN slug = 'index' THEN '' ELSE regexp_replace(slug, '/index$', '/') END,
                             '^/', '') AS s2
    FROM slugged)
)
"""

FILE_SLUGS = SLUG_STEPS + "SELECT path, slug, simple_slug FROM keyed"

CORPUS_FILES = SLUG_STEPS + """
SELECT path, slug, suffix(path, '.md') AS is_note, raw IS NOT NULL AS has_text FROM keyed
WHERE NOT list_has_any(string_split(path, '/'), ['private', 'templates', '.obsidian'])
"""

PUBLISHED_NOTES = SLUG_STEPS + r"""
SELECT path, slug FROM (
  SELECT path, slug,
    regexp_extract(coalesce(raw, ''), '^---[ \t]*\r?\n((?s:.*?))\r?\n---[ \t]*(\r?\n|$)', 1) AS fm,
    regexp_matches(coalesce(raw, ''), '^---[ \t]*\r?\n---[ \t]*(\r?\n|$)') AS empty_fm
  FROM keyed WHERE suffix(path, '.md'))
WHERE empty_fm OR NOT regexp_matches(
  regexp_extract(fm, '(?m)^draft:[ \t]*([^\r\n]*)$', 1), '^("true"|''true''|true|True|TRUE)[ \t]*$')
"""

CORPUS_CHANGE_APPLY = r"""
SELECT path, raw, changed_at AS mtime FROM (
  SELECT * FROM (
    SELECT -4611686018427387904 AS seq, 'add' AS type, path, raw, timezone('UTC', mtime) AS changed_at
    FROM note_files
    UNION ALL
    SELECT seq, type, path, raw, timezone('UTC', changed_at) FROM note_changes)
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY seq DESC) = 1)
WHERE type <> 'delete'
"""

CHANGED_FOLDERS = r"""
WITH s AS (SELECT string_split(path, '/') AS segs FROM note_changes)
SELECT array_to_string(segs[1:n], '/') AS folder, count(*) AS events
FROM s, range(1, len(segs)) AS r(n)
GROUP BY folder
"""

# Link occurrences of note bodies: front matter dropped, %%comments%% removed, code masked,
# then wiki links, Markdown links and bare URLs in text order.
LINK_PATTERN = (r"(!?)(\[\[)([^\[\]|#\\]+)?(#+[^\[\]|#\\]+)?(\\?\|[^\[\]#]*)?\]\]"
                r"|(!?)(\[)([^\[\]]*)\]\(([^()\s]*)\)|(https?://[^\s]*[^\s.,;:!?)])")

NOTE_LINKS = r"""
WITH notes AS (
  SELECT path, coalesce(raw, '') AS raw FROM note_files WHERE suffix(path, '.md')
), bodies AS (
  SELECT path,
    CASE WHEN regexp_matches(raw, '\A---[ \t]*\r?\n---[ \t]*(?:\r?\n|\z)')
         THEN regexp_replace(raw, '\A---[ \t]*\r?\n---[ \t]*(?:\r?\n|\z)', '')
         ELSE regexp_replace(raw, '\A---[ \t]*\r?\n([\s\S]*?)\r?\n---[ \t]*(?:\r?\n|\z)', '') END AS body
  FROM notes
), masked AS (
  SELECT path, regexp_replace(regexp_replace(regexp_replace(body, '%%[\s\S]*?%%', '', 'g'),
           '(?m)^```[^\n]*\n[\s\S]*?^```[^\n]*$', '', 'g'), '`[^`\n]*`', '', 'g') AS body
  FROM bodies
), found AS (
  SELECT path, regexp_extract_all(body, '{pattern}', 0) AS ms FROM masked
), occ AS (
  SELECT path, CAST(i AS INTEGER) AS pos, ms[i] AS m FROM found, range(1, len(ms) + 1) AS r(i)
), parts AS (
  SELECT path, pos, regexp_extract(m, '{pattern}',
    ['wbang', 'wmark', 'wtarget', 'wanchor', 'walias', 'mbang', 'mmark', 'mtext', 'mdest', 'url']) AS g
  FROM occ
), groups AS (
  SELECT path, pos, g.wbang, g.wmark, g.wtarget, g.wanchor, g.walias, g.mbang, g.mmark, g.mtext, g.mdest, g.url
  FROM parts
), shaped AS (
  SELECT path, pos,
    CASE WHEN wmark <> '' THEN 'wiki' WHEN mmark <> '' THEN 'markdown' ELSE 'url' END AS kind,
    (wbang = '!' OR mbang = '!') AS is_embed,
    CASE WHEN mmark <> '' THEN mdest ELSE url END AS dest, wtarget, wanchor, walias, mmark, mtext, wmark
  FROM groups
), linked AS (
  SELECT path, pos, kind, is_embed,
    trim(CASE WHEN kind = 'wiki' THEN wtarget ELSE regexp_extract(dest, '^([^#]*)', 1) END) AS target,
    CASE WHEN kind = 'wiki' THEN CASE WHEN wanchor <> '' THEN regexp_replace(wanchor, '^#+', '') END
         WHEN contains(dest, '#') THEN regexp_extract(dest, '^[^#]*#+(.*)$', 1) END AS anchor,
    CASE WHEN kind = 'wiki' THEN CASE WHEN walias <> '' THEN regexp_replace(walias, '^\\?\|', '') END
         WHEN kind = 'markdown' THEN mtext END AS alias
  FROM shaped
)
SELECT path, pos, kind, is_embed, target, anchor, alias,
  CASE WHEN regexp_matches(target, '^[A-Za-z][A-Za-z0-9+.-]*:') THEN 'external'
       WHEN target = '' AND anchor IS NOT NULL THEN 'same-page' ELSE 'internal' END AS class
FROM linked
""".replace("{pattern}", LINK_PATTERN.replace("'", "''"))

# Table of contents: headings of masked bodies, level <= 3, more than one kept heading,
# anchors de-duplicated over all headings of the note, depth rebased to the shallowest.
NOTE_OUTLINE = r"""
WITH notes AS (
  SELECT path, coalesce(raw, '') AS raw FROM note_files WHERE suffix(path, '.md')
), bodies AS (
  SELECT path,
    regexp_extract(raw, '\A---[ \t]*\r?\n([\s\S]*?)\r?\n---[ \t]*(?:\r?\n|\z)', 1) AS fm,
    CASE WHEN regexp_matches(raw, '\A---[ \t]*\r?\n---[ \t]*(?:\r?\n|\z)')
         THEN regexp_replace(raw, '\A---[ \t]*\r?\n---[ \t]*(?:\r?\n|\z)', '')
         ELSE regexp_replace(raw, '\A---[ \t]*\r?\n([\s\S]*?)\r?\n---[ \t]*(?:\r?\n|\z)', '') END AS body
  FROM notes
), masked AS (
  SELECT path, NOT regexp_matches(fm, '(?m)^enableToc:[ \t]*(false|False|FALSE)[ \t]*$') AS toc,
    regexp_replace(regexp_replace(regexp_replace(body, '%%[\s\S]*?%%', '', 'g'),
      '(?m)^```[^\n]*\n[\s\S]*?^```[^\n]*$', '', 'g'), '`[^`\n]*`', '', 'g') AS body
  FROM bodies
), found AS (
  SELECT path, toc, regexp_extract_all(body, '(?m)^(#{1,6})[ \t]+([^\r\n]*)$', 0) AS hs FROM masked
), heads AS (
  SELECT path, toc, i AS idx, length(regexp_extract(hs[i], '^(#{1,6})', 1)) AS level,
         trim(regexp_replace(trim(regexp_extract(hs[i], '^#{1,6}[ \t]+(.*)$', 1)), '[ \t]*#+$', '')) AS text
  FROM found, range(1, len(hs) + 1) AS r(i)
), anchored AS (
  SELECT *, replace(regexp_replace(lower(text), '[^\p{L}\p{N}\p{M}_ -]', '', 'g'), ' ', '-') AS a0 FROM heads
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY path, a0 ORDER BY idx) - 1 AS k FROM anchored
), kept AS (
  SELECT *, count(*) OVER (PARTITION BY path) AS n, min(level) OVER (PARTITION BY path) AS lo
  FROM numbered WHERE level <= 3 AND toc
)
SELECT path, CAST(row_number() OVER (PARTITION BY path ORDER BY idx) AS INTEGER) AS pos,
       CAST(level - lo AS INTEGER) AS depth, text,
       CASE WHEN k = 0 THEN a0 ELSE a0 || '-' || CAST(k AS VARCHAR) END AS anchor
FROM kept WHERE n > 1
"""

# Created / modified / published times: first present front-matter candidate (a bare 0
# is absent), then history and file time; unparseable or epoch-zero values give the run time.
NOTE_DATES = r"""
WITH notes AS (
  SELECT path, timezone('UTC', mtime) AS mtime, coalesce(raw, '') AS raw FROM note_files WHERE suffix(path, '.md')
), fm AS (
  SELECT path, mtime, regexp_extract(raw, '\A---[ \t]*\r?\n([\s\S]*?)\r?\n---[ \t]*(?:\r?\n|\z)', 1) AS fm FROM notes
), vals AS (
  SELECT path, mtime, {cols} FROM fm
), cand AS (
  SELECT path, mtime,
    coalesce({created}) AS c, coalesce({modified}) AS m, coalesce({published}) AS p FROM vals
), hist AS (
  SELECT path, max(timezone('UTC', committed_at)) AS h FROM note_history GROUP BY path
), parsed AS (
  SELECT cand.path, mtime, h, c, m, p,
    timezone('UTC', TRY_CAST(c AS TIMESTAMPTZ)) AS pc, timezone('UTC', TRY_CAST(m AS TIMESTAMPTZ)) AS pm,
    timezone('UTC', TRY_CAST(p AS TIMESTAMPTZ)) AS pp
  FROM cand LEFT JOIN hist USING (path)
), picked AS (
  SELECT path,
    CASE WHEN c IS NOT NULL THEN pc ELSE mtime END AS created,
    CASE WHEN m IS NOT NULL THEN pm WHEN c IS NOT NULL THEN pc ELSE coalesce(h, mtime) END AS modified,
    CASE WHEN p IS NOT NULL THEN pp END AS published
  FROM parsed
)
SELECT path,
  CASE WHEN created IS NULL OR created = TIMESTAMP '1970-01-01' THEN TIMESTAMP '2025-12-22 04:00:00' ELSE created END,
  CASE WHEN modified IS NULL OR modified = TIMESTAMP '1970-01-01' THEN TIMESTAMP '2025-12-22 04:00:00' ELSE modified END,
  CASE WHEN published IS NULL OR published = TIMESTAMP '1970-01-01' THEN TIMESTAMP '2025-12-22 04:00:00' ELSE published END
FROM picked
"""


def _fm_value(key: str) -> str:
    """SQL for one front-matter scalar: unquoted text, null when empty or a bare 0."""
    raw = rf"trim(regexp_extract(fm, '(?m)^{key}:[ \t]*([^\r\n]*)$', 1))"
    text = rf"regexp_replace(regexp_replace({raw}, '^\"(.*)\"$', '\1'), '^''(.*)''$', '\1')"
    return f"CASE WHEN {raw} IN ('', '0') THEN NULL ELSE {text} END AS \"v_{key}\""


_KEYS = {"created": ("created", "date"), "modified": ("modified", "lastmod", "updated", "last-modified"),
         "published": ("published", "publishDate", "date")}
NOTE_DATES = NOTE_DATES.replace("{cols}", ", ".join(_fm_value(k) for k in
                                                     dict.fromkeys(k for ks in _KEYS.values() for k in ks)))
for _name, _keys in _KEYS.items():
    NOTE_DATES = NOTE_DATES.replace("{" + _name + "}", ", ".join(f'"v_{k}"' for k in _keys))

# Tags per note: front-matter tags (flow list, dash list or comma text; 'tags' else 'tag')
# and inline #tags of the masked body, slugged per segment; digit-only inline tags ignored.
NOTE_TAGS = r"""
WITH notes AS (
  SELECT path, coalesce(raw, '') AS raw FROM note_files WHERE suffix(path, '.md')
), split AS (
  SELECT path,
    regexp_extract(raw, '\A---[ \t]*\r?\n([\s\S]*?)\r?\n---[ \t]*(?:\r?\n|\z)', 1) AS fm,
    CASE WHEN regexp_matches(raw, '\A---[ \t]*\r?\n---[ \t]*(?:\r?\n|\z)')
         THEN regexp_replace(raw, '\A---[ \t]*\r?\n---[ \t]*(?:\r?\n|\z)', '')
         ELSE regexp_replace(raw, '\A---[ \t]*\r?\n([\s\S]*?)\r?\n---[ \t]*(?:\r?\n|\z)', '') END AS body
  FROM notes
), lists AS (
  SELECT path, body, {tags} AS t_tags, {tag} AS t_tag FROM split
), fm_tags AS (
  SELECT path, body, coalesce(t_tags, t_tag) AS fmt FROM lists
), slugged AS (
  SELECT path, body,
    list_distinct(list_transform(list_filter(fmt, lambda x: x <> ''), lambda x:
      regexp_replace(replace(replace(regexp_replace(x, '\s', '-', 'g'), '&', '-and-'), '%', '-percent'),
                     '[?#]', '', 'g'))) AS fmt
  FROM fm_tags
), masked AS (
  SELECT path, fmt, regexp_replace(regexp_replace(regexp_replace(body, '%%[\s\S]*?%%', '', 'g'),
      '(?m)^```[^\n]*\n[\s\S]*?^```[^\n]*$', '', 'g'), '`[^`\n]*`', '', 'g') AS body
  FROM slugged
), inline AS (
  SELECT path, unnest(regexp_extract_all(body, '(?m)(?:^|[ ])#([\p{L}\p{M}\p{N}_-]+(?:/[\p{L}\p{M}\p{N}_-]+)*)', 1)) AS tag
  FROM masked
), all_tags AS (
  SELECT path, unnest(fmt) AS tag FROM masked WHERE fmt IS NOT NULL
  UNION ALL
  SELECT path, replace(replace(tag, '&', '-and-'), '%', '-percent') FROM inline
  WHERE NOT regexp_full_match(tag, '[0-9/]+')
)
SELECT DISTINCT a.path, a.tag,
  CASE WHEN list_contains(coalesce(m.fmt, []), a.tag) THEN 'frontmatter' ELSE 'inline' END AS source
FROM all_tags a JOIN masked m USING (path)
"""


def _fm_list(key: str) -> str:
    """SQL for a front-matter list: flow list, dash list or comma text; null when empty."""
    inline = rf"trim(regexp_extract(fm, '(?m)^{key}:[ \t]*([^\r\n]*)$', 1))"
    dashes = rf"regexp_extract(fm, '(?m)^{key}:[ \t]*\r?\n((?:[ \t]+-[^\r\n]*(?:\r?\n|$))+)', 1)"
    unquote = r"regexp_replace(regexp_replace(trim(x), '^\"(.*)\"$', '\1'), '^''(.*)''$', '\1')"
    dash_items = rf"list_transform(list_filter(string_split_regex({dashes}, '\r?\n'), lambda x: trim(x) <> ''), " \
                 rf"lambda x: regexp_replace(regexp_replace(trim(regexp_replace(x, '^[ \t]*-[ \t]*', '')), " \
                 rf"'^\"(.*)\"$', '\1'), '^''(.*)''$', '\1'))"
    flow = rf"list_transform(list_filter(string_split(regexp_replace({inline}, '^\[|\]$', '', 'g'), ','), " \
           rf"lambda x: trim(x) <> ''), lambda x: {unquote})"
    comma = rf"list_filter(list_transform(string_split({unquote.replace('trim(x)', inline)}, ','), lambda x: trim(x)), " \
            rf"lambda x: x <> '')"
    return (rf"CASE WHEN {inline} = '' AND {dashes} <> '' THEN {dash_items} "
            rf"WHEN regexp_matches({inline}, '^\[.*\]$') THEN {flow} "
            rf"WHEN {inline} <> '' THEN {comma} END")


NOTE_TAGS = NOTE_TAGS.replace("{tags}", _fm_list("tags")).replace("{tag}", _fm_list("tag"))

"""Which files of a corpus its own ``.gitignore`` files keep out, by the rules of git."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RULE = "struct<regex:string,rule:string,back_in:boolean,folders_only:boolean>"
#: Named classes inside brackets, as Java's regular expressions write them.
NAMED_CLASSES = {"alpha": r"\p{Alpha}", "digit": r"\p{Digit}", "alnum": r"\p{Alnum}", "upper": r"\p{Upper}", "lower": r"\p{Lower}",
                 "space": r"\s", "punct": r"\p{Punct}", "xdigit": r"\p{XDigit}"}
_TOKEN = re.compile(r"\\(?P<escaped>.)|(?P<set>\[[!^]?\]?(?:\[:\w+:\]|\\.|[^\]\\])*\])|(?P<star>\*+)|(?P<any>\?)|(?P<plain>[^\\\[])", re.S)


def _one_of(brackets: str) -> str:
    """A bracket expression in Java's syntax; it never matches a slash."""
    inner = brackets[1:-1]
    negated = inner[0] in "!^"
    parts = re.findall(r"\[:(\w+):\]|\\(.)|(.)", inner[negated:], re.S)
    body = "".join(NAMED_CLASSES.get(name, "") if name else f"\\{c}" if c and c in r"\[]^&" else "-" if c == "-" else re.escape(c or e) for name, e, c in parts)
    return f"(?!/)[{'^' * negated}{body}]"


def pattern_regex(pattern: str) -> str | None:
    """The expression for paths below the pattern's folder; null if nothing can match."""
    tied, rest, out = "/" in pattern, pattern.removeprefix("/"), []
    at = 0
    while at < len(rest):
        found = _TOKEN.match(rest, at)
        if not found:
            return None  # an open bracket, or a backslash at the end
        start, at = at, found.end()
        if found["star"]:
            whole = len(found["star"]) == 2 and (start == 0 or rest[start - 1] == "/")
            if whole and at < len(rest) and rest[at] == "/" and tied:
                out.append("(?:.*/)?")
                at += 1
            else:
                out.append(".+" if whole and at == len(rest) and start else "[^/]*")
        elif found["set"]:
            out.append(_one_of(found["set"]))
        else:
            out.append("[^/]" if found["any"] else re.escape(found["escaped"] or found["plain"]))
    return f"(?s)\\A{'' if tied else '(?:.*/)?'}{''.join(out)}\\z" if rest else None


def read_rule(line: str) -> dict | None:
    """One line of a ``.gitignore`` file; null if it is no rule."""
    text = re.match(r"(?:\\.|[^\\ ]| +(?! *\Z)|\\\Z)*", line, re.S)[0]
    if not text or text.startswith("#"):
        return None
    pattern = text.removeprefix("!")
    folders_only = pattern.endswith("/")
    return {"regex": pattern_regex(pattern.removesuffix("/")), "rule": text, "back_in": text.startswith("!"), "folders_only": folders_only}


def _above(path: Column) -> Column:
    """The folders around a path, from the root, which is the empty text, down."""
    parts = F.split(path, "/")
    return F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))


def ignored_files(files: DataFrame, ignore_files: DataFrame) -> DataFrame:
    """Ignored files with the rule that decides: (path, rule_file, rule_line, rule).

    Of the rules that match, the last line of the deepest ``.gitignore`` file counts, and ``!`` takes back
    in. Nothing below an ignored folder comes back: there the topmost such folder's rule decides. Folders
    are judged once each, not once for every file in them.
    """
    @F.arrow_udf(_RULE)
    def rules_of(lines: pa.Array) -> pa.Array:
        fields = [("regex", pa.string()), ("rule", pa.string()), ("back_in", pa.bool_()), ("folders_only", pa.bool_())]
        return pa.array([read_rule(line) for line in lines.to_pylist()], pa.struct(fields))

    lines = ignore_files.select(F.col("path").alias("rule_file"), F.posexplode(F.split("raw", "\r?\n")).alias("at", "line"))
    rules = (lines.select("rule_file", (F.col("at") + 1).alias("rule_line"), rules_of("line").alias("r")).filter("r.regex is not null")
             .groupBy("rule_file").agg(F.array_sort(F.collect_list(F.struct("rule_line", "r.*"))).alias("rules"))
             .withColumn("folder", F.regexp_replace("rule_file", r"/?[^/]*$", "")))
    folders = files.select(F.explode(_above(F.col("path"))).alias("node")).filter("node != ''").distinct().withColumn("is_folder", F.lit(True))
    nodes = folders.unionByName(files.select(F.col("path").alias("node"), F.lit(False).alias("is_folder")))
    asked = nodes.select("node", "is_folder", F.posexplode(_above(F.col("node"))).alias("depth", "folder")).join(rules, "folder")
    below = F.when(F.col("folder") == "", F.col("node")).otherwise(F.substr("node", F.length("folder") + 2))
    fits = F.filter("rules", lambda r: (F.col("is_folder") | ~r["folders_only"]) & F.rlike(below, r["regex"]))
    decided = (asked.select("node", "is_folder", "depth", "rule_file", F.try_element_at(fits, F.lit(-1)).alias("r")).filter("r is not null")
               .groupBy("node", "is_folder").agg(F.max(F.struct("depth", "rule_file", "r")).alias("d")).filter("not d.r.back_in"))
    around = files.select("path", F.posexplode(F.concat(_above(F.col("path")), F.array("path"))).alias("level", "node"))
    found = around.withColumn("is_folder", F.col("node") != F.col("path")).join(decided, ["node", "is_folder"])
    first = found.groupBy("path").agg(F.min(F.struct("level", "d.rule_file", "d.r.rule_line", "d.r.rule")).alias("f"))
    return first.select("path", "f.rule_file", "f.rule_line", "f.rule")

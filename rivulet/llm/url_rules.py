"""Allow and block web addresses by rules on a host with its subdomains and a path prefix.

Hosts are written backwards (``com.example.``), so a host and all its subdomains are one interval
of keys. Rules and addresses are sorted together by key and swept once: where a rule's interval
opens, the stack of active rules grows; where it closes, it shrinks; an address takes the stack
found at its key and keeps the rules whose path it starts with. The sweep runs in many lanes.
Addresses are dealt over the lanes by a hash of the whole row, so a host that holds a third of
all rows is spread evenly, and every lane gets all rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.frames import lower_ascii, pack, unpack

_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_CLOSE, _OPEN, _URL = 0, 1, 2


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def host_key(host: Column) -> Column:
    """Labels in reverse order, each with a dot after it: ``a.com`` gives ``com.a.``."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _events(rules: DataFrame) -> DataFrame:
    """Where a rule's interval opens or closes, with the stack that is active from there on."""
    entry = F.struct(F.length("rule").alias("length"), F.length("host").alias("depth"), "path", "verdict", "rule")
    by_host = (
        rules.select(lower_ascii(F.col("host")).alias("host"), "path", "verdict")
        .filter("host != '' AND path IS NOT NULL AND verdict IS NOT NULL")
        .withColumn("rule", F.concat("host", "path"))
        .groupBy(host_key(F.col("host")).alias("key")).agg(F.sort_array(F.collect_set(entry)).alias("own")))
    labels = F.split(F.expr("substr(key, 1, length(key) - 1)"), r"\.")
    outer = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit(".")))
    stacks = (
        by_host.select("key", F.explode(outer).alias("at"))
        .join(by_host.select(F.col("key").alias("at"), "own"), "at")
        .groupBy("key")
        .agg(F.flatten(F.collect_list("own")).alias("stack"),
             F.flatten(F.collect_list(F.when(F.col("at") != F.col("key"), F.col("own")))).alias("below")))
    # "/" is the character after ".", so this is the end of all keys that start with the rule's key
    after = F.expr("concat(substr(key, 1, length(key) - 1), '/')")
    return (stacks.select("key", F.lit(_OPEN).alias("kind"), "stack")
            .unionByName(stacks.select(after.alias("key"), F.lit(_CLOSE).alias("kind"), F.col("below").alias("stack"))))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow",
               lanes: int | None = None) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has the text columns ``host``, ``path`` and ``verdict``. A rule fits its host and all
    subdomains if the address's path starts with the rule's path; the longest fitting rule wins.
    Where none fits, ``rule`` is null and ``verdict`` is ``default``. An address that is null or has
    no ``://`` has an empty host and path and fits no rule. Rules without a host, path or verdict are
    ignored. Repeated rows are judged one by one; an empty table gives an empty result. Columns of
    ``pages`` that carry a name of an added column are replaced.
    """
    lanes = lanes or 4 * int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sweep = (
        pack(pages, host=host_of(F.col(url)), path=path_of(F.col(url)),
             lane=F.pmod(F.xxhash64(*pages.columns), F.lit(lanes)).cast("int"))
        .withColumns({"key": host_key(F.col("host")), "kind": F.lit(_URL)})
        .unionByName(_events(rules).withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1)))),
                     allowMissingColumns=True))
    order = Window.partitionBy("lane").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    fitting = F.filter("active", lambda r: F.startswith(F.col("path"), r["path"]))
    judged = (
        sweep.withColumn("active", F.last("stack", ignorenulls=True).over(order))
        .filter(F.col("kind") == _URL)
        .withColumn("best", F.array_max(fitting))
        .select("row", "host", "path", F.col("best.rule").alias("rule"),
                F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
    return unpack(judged, "host", "path", "rule", "verdict")

"""Deal documents over shards of equal size and keep equal texts together.

Balanced label propagation: every document starts in some shard. In each round, linked documents move to
the shard where most of their group already is, as far as its quota has room; if it is full, those outside
go to the fullest place of their group that isn't. Documents without links then fill the shards up, so
that their row counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.ranking import add_row_numbers
from rivulet.session import checkpoint_root

#: Bytes counted for each document besides its text.
ROW_BYTES = 16
#: Groups larger than this many shards move in several pieces.
PIECE = 1
#: Most rounds of moves; the propagation ends as soon as nothing moves.
ROUNDS = 12

_COLUMNS = ("key", "size", "text_crc32", "piece", "shard")


def _numbers(values: list[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def _per_shard(rows: DataFrame, column: str, value: Column, shards: int) -> list[int]:
    """Sums of one column by shard; at most a row a shard comes to the driver."""
    found = {r[0]: r[1] for r in rows.groupBy(column).agg(value).collect()}
    return [found.get(s, 0) or 0 for s in range(shards)]


def _propagate(linked: DataFrame, quota: int, shards: int) -> DataFrame:
    """Move linked rows towards their group, a piece at a time, while no shard takes more than its quota."""
    for turn in range(ROUNDS):
        room = [max(0, quota - n) for n in _per_shard(linked, "shard", F.count("*"), shards)]
        spot = F.struct("n", F.xxhash64("piece", "shard").alias("draw"), "shard")
        groups = (linked.groupBy("piece", "shard").agg(F.count("*").alias("n"))
                  .groupBy("piece").agg(F.sum("n").alias("all"), F.max(spot).alias("home"),
                                        F.max(F.when(F.get(_numbers(room), F.col("shard")) > 0, spot)).alias("open")))
        full = F.get(_numbers(room), F.col("home.shard")) <= 0
        groups = groups.select("piece", F.col("home.shard").alias("home"), F.when(full, F.col("open.shard")).otherwise(F.col("home.shard")).alias("target"),
                               (F.col("all") - F.col("home.n") - F.when(full, F.col("open.n")).otherwise(0)).alias("moving"))
        groups = groups.filter("moving > 0 and target is not null").checkpoint()
        asked = _per_shard(groups, "target", F.sum("moving"), shards)
        if not any(asked):
            break
        share = [min(1.0, r / a) if a else 0.0 for r, a in zip(room, asked, strict=True)]
        draw = F.pmod(F.xxhash64("piece", F.lit(turn)), F.lit(1 << 30)) / (1 << 30)
        going = groups.filter(draw < F.get(_numbers(share), F.col("target"))).select("piece", "home", "target")
        moved = linked.join(going, "piece", "left")
        stays = F.col("target").isNull() | (F.col("shard") == F.col("home"))
        linked = moved.withColumn("shard", F.when(stays, F.col("shard")).otherwise(F.col("target"))).select(*_COLUMNS).checkpoint()
    return linked


def place_texts(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Give each document a shard and a slot in it.

    Returns ``key``, ``size`` (bytes of the text and 16 more), ``text_crc32``, ``shard`` (from 0) and
    ``slot`` (from 0, without gaps). Row counts of shards differ by one at most, also if there are fewer
    documents than shards. Equal texts share a shard, but for groups too large for one and a few
    documents that the last levelling moves. Null counts as an empty text. Repeated rows are placed one
    by one; other columns are left out. Only keys, hashes and counts are shuffled, never the texts.
    """
    checkpoint_root(docs.sparkSession)
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = docs.select(F.col(key).alias("key"), (F.octet_length(whole) + F.lit(ROW_BYTES)).cast("long").alias("size"),
                       F.crc32(whole.cast("binary")).alias("text_crc32"), F.xxhash64(whole, F.octet_length(whole)).alias("same")).checkpoint()
    total = rows.count()
    targets = [total // shards + (s < total % shards) for s in range(shards)]
    most = max(1, int(total / shards * PIECE))
    groups = rows.groupBy("same").agg(F.count("*").alias("n")).filter("n > 1").select("same", F.ceil(F.col("n") / most).alias("pieces"))
    draw = F.xxhash64("key", F.lit(1))
    dealt = rows.join(groups, "same", "left").select(
        "key", "size", "text_crc32", F.when(F.col("pieces").isNotNull(), F.xxhash64("same", F.pmod(draw, F.col("pieces")))).alias("piece"),
        F.pmod(F.xxhash64("key", F.lit(2)), F.lit(shards)).cast("int").alias("shard")).checkpoint()
    linked = _propagate(dealt.filter("piece is not null"), total // shards, shards)

    # linked documents keep their shard up to its size; all others fill what is left
    numbered = add_row_numbers(linked, ["shard"], [F.col("piece"), F.xxhash64("key"), F.col("key")], "slot")
    target = F.get(F.array(*[F.lit(t) for t in targets]), F.col("shard"))
    held = [min(n, t) for n, t in zip(_per_shard(linked, "shard", F.count("*"), shards), targets, strict=True)]
    rest = numbered.filter(F.col("slot") >= target).select(*_COLUMNS).unionByName(dealt.filter("piece is null"))
    rest = add_row_numbers(rest, [], [F.xxhash64("key", F.lit(3)), F.col("key")], "turn")
    until, gaps = 0, []
    for s, (n, t) in enumerate(zip(held, targets, strict=True)):
        if t > n:
            gaps.append((s, until, until + t - n, n - until))
            until += t - n
    ends = F.array(*[F.lit(end) for _, _, end, _ in gaps] or [F.lit(0)])
    gap = F.size(F.filter(ends, lambda end: end <= F.col("turn")))
    filled = rest.withColumn("gap", gap).select(
        "key", "size", "text_crc32", F.get(F.array(*[F.lit(s) for s, *_ in gaps] or [F.lit(0)]), F.col("gap")).alias("shard"),
        (F.col("turn") + F.get(F.array(*[F.lit(shift) for *_, shift in gaps] or [F.lit(0)]), F.col("gap"))).alias("slot"))
    kept = numbered.filter(F.col("slot") < target).select("key", "size", "text_crc32", "shard", "slot")
    return kept.unionByName(filled).withColumnRenamed("key", key)


def write_shards(docs: DataFrame, places: DataFrame, path: str, key: str = "doc_id") -> None:
    """Write documents with unique keys as Parquet, a folder ``shard=N`` per shard, each part in slot order."""
    placed = docs.drop("shard", "slot").join(places.select(key, "shard", "slot"), key)
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)

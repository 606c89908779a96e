"""Find near copies of texts by order-preserving min-hash sketches and a banded alignment.

A text is the sequence of its overlapping runs of five words (shingles), each labelled with how often it
stood before. A sketch takes the few shingles that are smallest under one hash function and keeps their
order in the text, so texts with the same sketch tend to agree in long stretches, in order. Many
sketches make it near certain that similar texts share one.

Texts that are equal word for word are one class from the start. All classes that share a sketch are
candidates. Each is first compared with the smallest and the largest class of the sketch, which connects
most of them. What is still apart is then compared in blocks, where pairs that are connected already are
passed over, as they can't change a group. A comparison aligns the shingles of both texts within a band
around the diagonal; texts are linked if the aligned shingles make up at least ``min_similarity`` of all
shingles of both. Groups are what links connect.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm import text as tx
from rivulet.llm.components import components
from rivulet.llm.exchange import give_back
from rivulet.llm.frames import pack, unpack
from rivulet.session import checkpoint_root

WORDS = 5
SKETCHES = 20
MINIMA = 4
BLOCK = 1024
BLOCK_BYTES = 4 << 20
_SEEDS = np.random.default_rng(71).integers(1, 1 << 63, (2, SKETCHES)).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of all runs of five words, the n-th copy of a run distinct from the others.

    A shorter text is one shingle; a text without words has none.
    """
    found = tx.grams(words, min(WORDS, len(words))) if len(words) else words
    order = np.argsort(found, kind="stable")
    ranked = found[order]
    if not (len(ranked) > 1 and (ranked[1:] == ranked[:-1]).any()):
        return found
    start = np.r_[True, ranked[1:] != ranked[:-1]]
    nth = np.arange(len(ranked)) - np.maximum.accumulate(np.where(start, np.arange(len(ranked)), 0))
    out = found.copy()
    again = nth > 0
    out[order[again]] = tx.mix(ranked[again] + nth[again].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return out


def sketches(found: np.ndarray) -> np.ndarray:
    """One key a sketch: the smallest shingles under its hash function, in text order."""
    least = min(MINIMA, len(found))
    step = max(1, (1 << 18) // len(found))  # a bounded table, however long the text
    keys = []
    for at in range(0, SKETCHES, step):
        salts, factors = _SEEDS[:, at:at + step, None]
        hashed = (found ^ salts) * factors
        hashed ^= hashed >> np.uint64(32)
        places = np.sort(np.argpartition(hashed, least - 1, axis=1)[:, :least], axis=1)
        key = np.zeros(len(places), np.uint64)
        for k in range(least):
            key = key * np.uint64(0x9E3779B97F4A7C15) + found[places[:, k]]
        keys.append(tx.mix(key + salts[:, 0]))
    return np.concatenate(keys)


def alignment(a: np.ndarray, b: np.ndarray, min_similarity: float) -> float:
    """Share of the shingles of both texts that can be aligned in order; 0 if below ``min_similarity``."""
    total = len(a) + len(b)
    needed = min_similarity * total / (1 + min_similarity)
    if min(len(a), len(b)) < needed:
        return 0.0
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = total - 2 * needed  # a pair further off the diagonal leaves too many shingles unaligned
    near = np.abs(at_a - at_b) <= band
    path = at_b[near][np.argsort(at_a[near])]
    if len(path) < needed:
        return 0.0
    aligned = len(path)
    if (np.diff(path) < 0).any():
        ends: list[int] = []
        for place in path.tolist():
            k = bisect_left(ends, place)
            ends[k:k + 1] = [place]
        aligned = len(ends)
    similarity = aligned / (total - aligned)
    return similarity if similarity >= min_similarity else 0.0


def _per_text(texts: pa.Array):
    for run in tx.runs(texts):
        words, first = tx.words(run)
        for a, b in zip(first[:-1], first[1:], strict=True):
            yield words[a:b]


def _wording(words: np.ndarray) -> int | None:
    """A number for the sequence of words; null if there are none."""
    if not len(words):
        return None
    places = np.arange(1, len(words) + 1, dtype=np.uint64)
    return int(tx.mix(tx.mix(words + tx.mix(places)).sum(keepdims=True)).view(np.int64)[0])


@F.arrow_udf(T.LongType())
def wording(texts: pa.Array) -> pa.Array:
    """Equal for texts with the same words in the same order, whatever stands between them."""
    numbers = [_wording(words) for words in _per_text(texts)]
    give_back()
    return pa.array(numbers, pa.int64())


@F.arrow_udf(T.StructType([T.StructField("wording", T.LongType()), T.StructField("keys", T.ArrayType(T.LongType()))]))
def _sketch(texts: pa.Array) -> pa.Array:
    numbers, keys = [], []
    for words in _per_text(texts):
        numbers.append(_wording(words))
        keys.append(sketches(shingles(words)).view(np.int64) if len(words) else None)
    give_back()
    return pa.StructArray.from_arrays([pa.array(numbers, pa.int64()), pa.array(keys, pa.list_(pa.int64()))], names=["wording", "keys"])


def _comparison(min_similarity: float):
    @F.arrow_udf("double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(_per_text(left), _per_text(right), strict=True)
        found = [alignment(shingles(a), shingles(b), min_similarity) for a, b in pairs]
        give_back()
        return pa.array(found, pa.float64())

    return compare


def _bodies(docs: DataFrame, text: str, asked: DataFrame) -> DataFrame:
    """One text for each of the wordings asked for."""
    return (docs.select(wording(F.col(text)).alias("wording"), F.col(text).alias("body")).join(asked, "wording", "left_semi")
            .groupBy("wording").agg(F.min("body").alias("body")))


def _first_links(docs: DataFrame, held: DataFrame, shared: DataFrame, text: str, min_similarity: float) -> DataFrame:
    """Links of each wording with the smallest and the largest one that share a sketch with it."""
    pairs = (
        held.join(shared, "key")
        .select("wording", F.explode(F.array("least", "most")).alias("other")).filter("wording != other")
        .select(F.least("wording", "other").alias("a"), F.greatest("wording", "other").alias("b")).distinct().checkpoint())
    texts = _bodies(docs, text, pairs.select(F.explode(F.array("a", "b")).alias("wording")).distinct())
    both = (pairs.join(texts.select(F.col("wording").alias("a"), F.col("body").alias("left")), "a")
            .join(texts.select(F.col("wording").alias("b"), F.col("body").alias("right")), "b"))
    return both.filter(_comparison(min_similarity)("left", "right") > 0).select("a", "b")


def shared_counts(found: list[np.ndarray]) -> np.ndarray:
    """For every two texts the number of shingles they share, in whatever order."""
    everything = np.concatenate(found)
    order = np.argsort(everything, kind="stable")
    owner = np.repeat(np.arange(len(found)), [len(f) for f in found])[order]
    _, column, times = np.unique(everything[order], return_inverse=True, return_counts=True)
    repeated = times[column] > 1
    owner, column = owner[repeated], (np.cumsum(times > 1) - 1)[column[repeated]]
    counts, width = np.zeros((len(found), len(found)), np.int32), 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        holds = np.zeros((len(found), width), np.float32)
        holds[owner[a:b], column[a:b] - start] = 1
        counts += (holds @ holds.T).astype(np.int32)
    return counts


def connecting_links(found: list[np.ndarray], parts: np.ndarray, slots: np.ndarray, min_similarity: float) -> list[tuple[int, int]]:
    """Links that connect texts of different parts; with two slots, only between the slots."""
    sizes = np.array([len(f) for f in found])
    needed = min_similarity * (sizes[:, None] + sizes) / (1 + min_similarity)
    counts = shared_counts(found)
    open_pairs = np.triu((counts >= needed) & (parts[:, None] != parts), 1)
    if (slots != slots[0]).any():
        open_pairs &= slots[:, None] != slots
    left, right = np.nonzero(open_pairs)
    links, parts = [], parts.copy()
    for k in np.argsort(-counts[left, right], kind="stable"):
        a, b = left[k], right[k]
        if parts[a] != parts[b] and alignment(found[a], found[b], min_similarity):
            links.append((a, b))
            parts[parts == parts[b]] = parts[a]
    return links


def _apart(crowded: DataFrame, joined: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Members of crowded sketches with their components, and the sketches whose members aren't all connected.

    Of sketches with the same members one is enough. ``top`` is the component with most members.
    """
    members = (crowded.join(joined.withColumnRenamed("node", "wording"), "wording", "left")
               .withColumn("component", F.coalesce("component", "wording")))
    parts = members.groupBy("key", "component").agg(
        F.count("*").alias("n"), F.sum("size").alias("size"), F.expr("bit_xor(xxhash64(wording))").alias("mark"))
    slots = lambda n, size: F.greatest(F.ceil(n / BLOCK), F.ceil(size / BLOCK_BYTES)).cast("int")
    biggest = F.max(F.struct("n", "component", "size"))
    sketches_apart = (
        parts.groupBy("key").agg(biggest.alias("top"), F.sum("n").alias("n"), F.sum("size").alias("size"),
                                 F.expr("bit_xor(mark)").alias("mark"), F.count("*").alias("parts"))
        .filter("parts > 1").groupBy("mark", "n").agg(F.min(F.struct("key", "top", "size")).alias("one"))
        .select("one.key", F.col("one.top.component").alias("top"), slots(F.col("one.top.n"), F.col("one.top.size")).alias("top_slots"),
                slots(F.col("n") - F.col("one.top.n"), F.col("one.size") - F.col("one.top.size")).alias("rest_slots")))
    return members, sketches_apart.checkpoint()


def _block_links(docs: DataFrame, members: DataFrame, apart: DataFrame, text: str, min_similarity: float, among_rest: bool) -> DataFrame:
    """Links between the largest component of a sketch and the rest, and, if asked for, among the rest."""
    placed = members.join(apart, "key")
    rest, spot = F.col("component") != F.col("top"), F.xxhash64("wording")
    first = F.lit(0) if among_rest else F.col("rest_slots")
    placed = placed.select(
        "key", "wording", "component",
        F.when(rest, F.pmod(spot, "rest_slots")).otherwise(F.col("rest_slots") + F.pmod(spot, "top_slots")).cast("int").alias("slot"),
        F.explode(F.when(rest, F.sequence(first, F.col("rest_slots") + F.col("top_slots") - 1))
                  .otherwise(F.sequence(F.lit(0), F.col("rest_slots") - 1))).alias("with"))
    texts = _bodies(docs, text, placed.select("wording").distinct())

    def compare(block: pa.Table) -> pa.Table:
        nodes, parts, slots = (block[c].to_numpy() for c in ("wording", "component", "slot"))
        links = []
        if (parts != parts[0]).any():
            found = [shingles(words) for words in _per_text(block["body"].combine_chunks())]
            links = connecting_links(found, parts, slots, min_similarity)
            del found
            give_back()
        return pa.table({"a": pa.array([nodes[a] for a, _ in links], pa.int64()), "b": pa.array([nodes[b] for _, b in links], pa.int64())})

    return (placed.join(texts, "wording").withColumns({"low": F.least("slot", "with"), "high": F.greatest("slot", "with")})
            .groupBy("key", "low", "high").applyInArrow(compare, "a long, b long"))


def _connected(docs: DataFrame, sketched: DataFrame, text: str, min_similarity: float) -> DataFrame:
    """Components of wordings, linked wherever two that share a sketch are similar enough."""
    held = sketched.filter("wording IS NOT NULL").groupBy("wording").agg(F.first("keys").alias("keys"), F.max("size").alias("size")).select(
        "wording", "size", F.explode("keys").alias("key"))
    shared = held.groupBy("key").agg(
        F.min("wording").alias("least"), F.max("wording").alias("most"), F.count("*").alias("n")).filter("least != most")
    links = _first_links(docs, held, shared, text, min_similarity).checkpoint()
    joined = components(links)
    crowded = held.join(shared.filter("n > 3").select("key"), "key", "left_semi").checkpoint()  # up to three are all compared by now
    for among_rest in (False, True):
        members, apart = _apart(crowded, joined)
        if not among_rest:  # in large sketches, growing the largest component first leaves less to compare
            apart = apart.filter("rest_slots > 1")
        if apart.isEmpty():
            continue
        links = links.unionByName(_block_links(docs, members, apart, text, min_similarity, among_rest)).checkpoint()
        joined = components(links)
    return joined


def group_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", min_similarity: float = 0.8) -> DataFrame:
    """One row per document: its key, ``group_id``, ``group_size`` and ``kept``.

    ``group_id`` is the smallest key of the group and ``kept`` marks the one document to stay. Words are
    compared with A-Z lower-cased and without punctuation. Null texts and texts without words are alone
    in their group. Of repeated rows with the same key and words, all carry the same marks. An empty
    table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    sketched = (docs.select(F.col(key).alias("key"), F.octet_length(F.col(text)).alias("size"), _sketch(F.col(text)).alias("found"))
                .select("key", "size", "found.wording", "found.keys").checkpoint())
    joined = _connected(docs, sketched, text, min_similarity).select(F.col("node").alias("wording"), "component")
    placed = sketched.select("key", "wording").join(joined, "wording", "left").withColumn("component", F.coalesce("component", "wording"))
    first = F.min(F.struct(F.col("key").isNull().alias("no_key"), F.col("key").alias("group_id"), F.col("wording").alias("chosen")))
    groups = placed.filter("component IS NOT NULL").groupBy("component").agg(first.alias("first"), F.count("*").alias("group_size"))
    alone = F.col("component").isNull()
    return placed.join(groups, "component", "left").select(
        F.col("key").alias(key), "wording",
        F.when(alone, F.col("key")).otherwise(F.col("first.group_id")).alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (alone | (F.col("key").eqNullSafe(F.col("first.group_id")) & (F.col("wording") == F.col("first.chosen")))).alias("kept"))


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", min_similarity: float = 0.8) -> DataFrame:
    """Keep one document of each group of near copies, with all its columns."""
    marked = group_near_copies(docs, key, text, min_similarity).checkpoint()
    leave = marked.filter("NOT kept").select(F.col(key).alias("_key"), F.col("wording").alias("_wording")).distinct()
    packed = pack(docs, _key=F.col(key), _wording=wording(F.col(text)))
    left = packed.join(leave, packed["_key"].eqNullSafe(leave["_key"]) & (packed["_wording"] == leave["_wording"]), "left_anti")
    repeated = marked.filter("kept AND wording IS NOT NULL").groupBy(key, "wording").count().filter("count > 1").limit(1).count()
    if repeated:  # rows that repeat the kept document's key and words
        worded = left.filter("_wording IS NOT NULL").dropDuplicates(["_key", "_wording"])
        left = left.filter("_wording IS NULL").unionByName(worded)
    return unpack(left)

"""Mix sources to target weights.

Every source is cut into blocks of documents by a hash. A source's target is met with whole
passes over its blocks plus a choice of further blocks whose sizes add up to the rest. The drawn
blocks are dealt over output shards by a splitting tree: at each node a multivariate
hypergeometric draw says how many blocks of each source go left, so every shard gets a random
but exact quota, and the shards together use each drawn block once. Only sizes per block reach the
driver: at most ``MAX_CELLS`` numbers, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.frames import pack, unpack

MAX_CELLS = 1 << 20
_RESULTS = ("size", "source_size", "target", "taken")


def word_count(text: Column) -> Column:
    """Number of words between blanks and line breaks; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycling_weights(cycle: Sequence[float]) -> Callable[[np.ndarray], np.ndarray]:
    """Weights given to the sources in code-point order, repeating ``cycle``."""
    return lambda sizes: np.resize(np.asarray(cycle, float), len(sizes))


def tempered_weights(exponent: float) -> Callable[[np.ndarray], np.ndarray]:
    """Weights that lift small sources: size to the power ``exponent``."""
    return lambda sizes: np.asarray(sizes, float) ** exponent


def capped_shares(sizes: np.ndarray, weights: np.ndarray, total: float, most: float) -> np.ndarray:
    """Share ``total`` by weight; what exceeds ``most`` times a source's size goes to the others."""
    limits, targets = most * sizes.astype(float), np.zeros(len(sizes))
    open_, left = limits > 0, float(total)
    while open_.any() and left > 0:
        share = left * weights / weights[open_].sum()
        full = open_ & (share >= limits)
        if not full.any():
            targets[open_] = share[open_]
            break
        targets[full] = limits[full]
        left -= limits[full].sum()
        open_ &= ~full
    return targets


def choose_blocks(sizes: np.ndarray, wanted: float) -> np.ndarray:
    """Choose blocks, in the given order where they fit, that add up to nearly ``wanted``."""
    chosen = np.zeros(len(sizes), bool)
    for i, size in enumerate(sizes):
        if 0 < size <= wanted:
            chosen[i] = True
            wanted -= size
    rest = np.where(chosen | (sizes == 0), np.inf, np.abs(sizes - wanted))
    if len(rest) and rest.min() < wanted:
        chosen[int(rest.argmin())] = True
    return chosen


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Deal ``quotas`` blocks per source over the shards; row ``k`` is what shard ``k`` gets."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    drawn = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.concatenate([split_quotas(drawn, left, rng), split_quotas(quotas - drawn, shards - left, rng)])


@dataclass
class Plan:
    """For each source: its size, its target, and the shards that take each of its blocks."""

    sources: list[str | None]
    sizes: np.ndarray
    targets: np.ndarray
    shards: list[list[list[int]]]


def plan_mix(sources: list[str | None], blocks: np.ndarray, weights: np.ndarray, total: float | None,
             most: float, shards: int, seed: int) -> Plan:
    """Decide the mix from ``blocks[source, block]``, the words in each block."""
    rng = np.random.default_rng(seed)
    sizes = blocks.sum(axis=1)
    if total is None:  # the smallest mix that takes every document at least once
        live = sizes > 0
        total = float((sizes[live] / weights[live]).max() * weights[live].sum()) if live.any() else 0.0
    targets = capped_shares(sizes, weights, total, most)
    draws = []
    for size, target, row in zip(sizes, targets, blocks, strict=True):
        passes = int(target // size) if size else int(target > 0)
        order = rng.permutation(len(row))
        drawn = [rng.permutation(np.flatnonzero(row)) for _ in range(passes)]
        drawn.append(order[choose_blocks(row[order], target - passes * size)])
        draws.append(np.concatenate(drawn).astype(int))
    quotas = split_quotas(np.array([len(d) for d in draws], np.int64), shards, rng)
    taken = []
    for source, drawn in enumerate(draws):
        shard_of = np.repeat(np.arange(shards), quotas[:, source])
        cells: list[list[int]] = [[] for _ in range(blocks.shape[1])]
        for block, shard in zip(drawn.tolist(), shard_of.tolist(), strict=True):
            cells[block].append(shard)
        taken.append(cells)
    return Plan(sources, sizes, targets, taken)


def draw_mix(docs: DataFrame, weights: Callable[[np.ndarray], np.ndarray], total: float | None = None,
             text: str = "text", source: str = "source", most: float = 3.0, shards: int = 64,
             blocks: int = 4096, fraction: float | None = 1.0, seed: int = 17) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``taken`` and ``shards`` to every document.

    ``weights`` maps the source sizes, in code-point order of their names with null last, to
    weights. The mix holds ``total`` words; else ``fraction`` of all words; with ``fraction=None``
    it is the smallest mix that takes every document at least once. No source is taken more than
    ``most`` times over; what that leaves is shared by weight among the others. ``shards`` lists
    the output shard of each copy of the document, so ``taken`` is ``size`` times its length.

    The draw depends only on the rows and the seed, so reruns agree. Null and empty texts have no
    words and are never drawn. Null is a source of its own. Repeated rows share a block and are
    drawn together. An empty table gives an empty result. Input columns that carry a name of an
    added column are replaced.
    """
    names = docs.select(source).distinct().count()
    if names > MAX_CELLS // 16:
        raise ValueError(f"{names} sources can't be weighed one by one; group them first")
    blocks = max(1, min(blocks, MAX_CELLS // max(1, names)))
    key = F.xxhash64(*[F.col(c) for c, kind in docs.dtypes if not kind.startswith("map")], F.lit(seed))
    sized = pack(docs, name=F.col(source).cast("string"), size=word_count(F.col(text)),
                 block=F.pmod(key, F.lit(blocks)).cast("int"))
    cells = sized.groupBy("name", "block").agg(F.sum("size").alias("words")).toPandas()
    order = sorted(cells["name"].dropna().unique()) + [None] * bool(cells["name"].isna().any())
    place = {name: i for i, name in enumerate(order)}
    table = np.zeros((len(order), blocks), np.int64)
    rows = [place[n if isinstance(n, str) else None] for n in cells["name"]]
    table[rows, cells["block"].to_numpy(int)] = cells["words"].to_numpy(np.int64)
    if total is None and fraction is not None:
        total = float(table.sum()) * fraction
    plan = plan_mix(order, table, weights(table.sum(axis=1)), total, most, shards, seed)
    decided = docs.sparkSession.createDataFrame(
        [(name, int(size), float(target), cell) for name, size, target, cell
         in zip(plan.sources, plan.sizes, plan.targets, plan.shards, strict=True)],
        "name string, source_size long, target double, cells array<array<int>>")
    # one row a source and at most MAX_CELLS lists in all: small enough to send everywhere
    mixed = (
        sized.join(F.broadcast(decided), sized["name"].eqNullSafe(decided["name"]))
        .withColumn("shards", F.when(F.col("size") > 0, F.get("cells", F.col("block"))).otherwise(F.array().cast("array<int>")))
        .withColumn("taken", F.col("size") * F.size("shards")))
    return unpack(mixed, *_RESULTS, "shards")


def write_order(mixed: DataFrame, shards: int = 64, seed: int = 17) -> DataFrame:
    """One row for each drawn copy, gathered by shard and shuffled inside it.

    Adds ``shard`` and ``copy`` and drops the bookkeeping of :func:`draw_mix`.
    """
    copies = pack(mixed, place=F.col("shards")).select(
        "row", F.posexplode("place").alias("copy", "shard"))
    return unpack(copies.repartition(shards, "shard").sortWithinPartitions(
        "shard", F.xxhash64("row", "copy", F.lit(seed))), "shard", "copy").drop(*_RESULTS, "shards")

"""Find groups of near-equal embedding vectors by refining a graph of nearest neighbours (NN-descent).

Vectors with the same direction bits under a few random projections make up the first neighbour lists.
Then neighbours of neighbours are compared round by round, and each vector keeps the nearest. Links at or
above the threshold connect vectors into groups. The list of a vector in a tight group is soon full of its own
group, so it is enlarged by as many places for vectors outside the group; these find the links between groups.
Each round also draws new projections, so pairs that shared no direction bits before get another chance. After
each round an audit compares one vector of some groups with all vectors; rounds go on until it finds (almost)
no unknown link. In the end the members of each group are compared in blocks and only counted, never listed
in pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.components import components
from rivulet.session import checkpoint_root

NEIGHBOURS = 8
TABLES = 6
BLOCK = 512
AUDITED = 256
MAX_ROUNDS = 24
_EDGES = "node long, other long, cosine double"


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Rows of equal length as a matrix of doubles with unit length."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    rows = flat.reshape(len(vectors), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _usable(vector: Column) -> Column:
    """Not null, not zero, and all components finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _nearest(nodes: np.ndarray, rows: np.ndarray, groups: np.ndarray, most: int) -> pa.Table:
    """The nearest ``most`` others of each row, and as many outside its group."""
    cosine = rows @ rows.T
    np.fill_diagonal(cosine, -2)
    most = min(most, len(nodes) - 1)
    parts = []
    for outside in (False, True) if most and len(np.unique(groups)) < len(nodes) else (False,):
        if outside:
            cosine[groups[:, None] == groups[None, :]] = -2
        near = np.argpartition(-cosine, most - 1, axis=1)[:, :most] if most else np.zeros((len(nodes), 0), int)
        found = np.take_along_axis(cosine, near, 1).ravel()
        real = found > -1.5
        parts.append(pa.table({"node": np.repeat(nodes, most)[real], "other": nodes[near].ravel()[real], "cosine": found[real]}))
    return pa.concat_tables(parts)


def _direction_bits(nodes: DataFrame) -> int:
    """How many bits leave about half a block of vectors to each key, in the largest kind."""
    largest = nodes.groupBy("kind").count().agg(F.max("count")).first()[0] or 0
    return max(0, math.ceil(math.log2(max(1, largest / (BLOCK / 2)))))


def _drawn_lists(nodes: DataFrame, bits: int, number: int) -> DataFrame:
    """Neighbours among vectors that share direction bits; crowded blocks are dealt into smaller ones."""

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def direction(vectors: pa.Array) -> pa.Array:
        lengths = np.diff(vectors.offsets.to_numpy())
        keys = np.zeros((len(vectors), TABLES), np.int64)
        for size in np.unique(lengths):  # one kind has one length, a batch may hold several kinds
            chosen = np.flatnonzero(lengths == size)
            planes = np.random.default_rng([size, number]).standard_normal((size, TABLES * bits))
            signs = (_matrix(vectors.take(pa.array(chosen))) @ planes > 0).reshape(len(chosen), TABLES, bits)
            keys[chosen] = signs @ (1 << np.arange(bits)) if bits else 0
        return pa.array(list(keys), pa.list_(pa.int64()))

    dealt = nodes.select("node", "kind", "group", "vector", F.posexplode(direction("vector")).alias("table", "key"))
    crowd = dealt.groupBy("kind", "table", "key").count()
    slots = F.ceil(F.col("count") / BLOCK)
    blocks = dealt.join(crowd, ["kind", "table", "key"]).withColumn("slot", F.pmod(F.xxhash64("node", "table", F.lit(number)), slots))

    def compare(block: pa.Table) -> pa.Table:
        return _nearest(block["node"].to_numpy(), _matrix(block["vector"]), block["group"].to_numpy(), NEIGHBOURS)

    return blocks.groupBy("kind", "table", "key", "slot").applyInArrow(compare, _EDGES)


def _keep_nearest(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """The nearest entries of each list, with as many places inside the vector's group as outside (``inside``)."""
    own, others = nodes.select("node", "group"), nodes.select(F.col("node").alias("other"), F.col("group").alias("other_group"))
    order = Window.partitionBy("node", "inside").orderBy(F.desc("cosine"), "other")
    return (edges.groupBy("node", "other").agg(F.max("cosine").alias("cosine")).join(own, "node").join(others, "other")
            .select("node", "other", "cosine", (F.col("group") == F.col("other_group")).alias("inside"))
            .withColumn("place", F.row_number().over(order)).filter(F.col("place") <= NEIGHBOURS).drop("place"))


def _descend(lists: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compare the neighbours of every vector with each other, in both directions of the lists."""
    back = lists.select(F.col("other").alias("node"), F.col("node").alias("other"), "inside")
    order = Window.partitionBy("node", "inside").orderBy(F.xxhash64("node", "other"))
    back = back.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= NEIGHBOURS).drop("place")
    around = (lists.select("node", "other").unionByName(back.select("node", "other")).distinct()
              .join(nodes.select(F.col("node").alias("other"), "group", F.col("vector").cast("array<float>").alias("vector")), "other")
              .groupBy("node").agg(F.collect_list("other").alias("others"), F.collect_list("group").alias("groups"),
                                    F.collect_list("vector").alias("vectors")))

    @F.arrow_udf(T.ArrayType(T.StructType([T.StructField("node", T.LongType()), T.StructField("other", T.LongType()),
                                           T.StructField("cosine", T.DoubleType())])))
    def compare(others: pa.Array, groups: pa.Array, vectors: pa.Array) -> pa.Array:
        found, sizes = [], [0]
        for k in range(len(others)):
            found.append(_nearest(others[k].values.to_numpy(), _matrix(vectors[k].values), groups[k].values.to_numpy(), 3))
            sizes.append(sizes[-1] + len(found[-1]))
        flat = pa.concat_tables(found).combine_chunks().to_struct_array()
        return pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), flat.combine_chunks() if isinstance(flat, pa.ChunkedArray) else flat)

    return around.select(F.explode(compare("others", "groups", "vectors")).alias("edge")).select("edge.*")


def _audit(nodes: DataFrame, min_cosine: float, number: int) -> DataFrame:
    """All links (node, other) of some vectors ``other``, found by comparing them with every vector.

    Each group, single vectors included, gives one vector at most, so a large group can't hide the small ones.
    """
    drawn = nodes.groupBy("group").agg(F.min_by(F.struct("node", "kind", "vector"), F.xxhash64("node", F.lit(number))).alias("one"))
    asked = drawn.orderBy(F.xxhash64("group", F.lit(number))).limit(AUDITED).select("one.*").collect()
    by_kind: dict[int, tuple[list, list]] = {}
    for row in asked:
        ids, vectors = by_kind.setdefault(row["kind"], ([], []))
        ids.append(row["node"])
        vectors.append(row["vector"])
    questions = {kind: (np.array(ids), _matrix(pa.array(vectors))) for kind, (ids, vectors) in by_kind.items()}

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def linked(kinds: pa.Array, own: pa.Array, vectors: pa.Array) -> pa.Array:
        kinds, own, out = kinds.to_numpy(), own.to_numpy(), [[] for _ in range(len(kinds))]
        for kind in np.unique(kinds):
            if kind in questions:
                ids, rows = questions[kind]
                chosen = np.flatnonzero(kinds == kind)
                near = _matrix(vectors.take(pa.array(chosen))) @ rows.T >= min_cosine
                for i, k in zip(*np.nonzero(near), strict=True):
                    if ids[k] != own[chosen[i]]:
                        out[chosen[i]].append(ids[k])
        return pa.array(out, pa.list_(pa.int64()))

    return nodes.select("node", F.explode(linked("kind", "node", "vector")).alias("other"))


def _count_links(members: DataFrame, min_cosine: float) -> DataFrame:
    """For each vector the number of rows linked to it within its group, comparing block with block."""
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("slots"))
    placed = members.join(sizes, "component").withColumn("slot", F.pmod(F.xxhash64("node"), F.col("slots")).cast("int"))
    paired = (placed.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("slots") - 1)))
              .withColumns({"low": F.least("slot", "with"), "high": F.greatest("slot", "with")}))

    def count(block: pa.Table) -> pa.Table:
        nodes, slots, copies = (block[c].to_numpy() for c in ("node", "slot", "copies"))
        near = _matrix(block["vector"]) @ _matrix(block["vector"]).T >= min_cosine
        np.fill_diagonal(near, False)
        if block["low"][0].as_py() != block["high"][0].as_py():
            near &= slots[:, None] != slots[None, :]
        return pa.table({"node": nodes, "links": near @ copies})

    return (paired.groupBy("component", "low", "high").applyInArrow(count, "node long, links long")
            .groupBy("node").agg(F.sum("links").alias("links")))


def group_near_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", group: str = "label",
                       min_cosine: float = 0.93, min_recall: float = 0.99) -> DataFrame:
    """One row per vector: its key, ``n_links``, ``component_id`` and ``kept``.

    Vectors are linked if their ``group`` values are equal and their cosine, in double precision, is at
    least ``min_cosine``. ``component_id`` is the smallest key that links lead to. Rows whose group is null or
    whose vector is null, empty, zero or not finite link with nothing. Repeated vectors are compared once and
    count as links of each other. Vectors of different lengths are never linked. Rounds stop once they join hardly any
    groups and ``min_recall`` of the audited vectors' links are known, averaged over the vectors that have links; if
    ``MAX_ROUNDS`` rounds don't get there, an error is raised. An empty table gives an empty result.
    """
    checkpoint_root(rows.sparkSession)
    doubles = F.col(vector).cast("array<double>")
    valid = F.col(group).isNotNull() & _usable(doubles)
    named = rows.select(F.col(key).alias("key"), doubles.alias("vector"),
                        F.when(valid, F.xxhash64(F.col(group), F.size(vector))).alias("kind"),
                        F.when(valid, F.xxhash64(F.col(group), doubles)).alias("node")).checkpoint()
    nodes = named.filter("node IS NOT NULL").groupBy("node").agg(
        F.first("kind").alias("kind"), F.first("vector").alias("vector"), F.count("*").alias("copies")).checkpoint()
    bits, total = _direction_bits(nodes), nodes.count()
    joined = rows.sparkSession.createDataFrame([], "node long, component long")
    unknown, lists, n_groups = joined.toDF("node", "other"), None, total
    for number in range(MAX_ROUNDS):
        grouped = nodes.join(joined, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component").checkpoint()
        edges = _drawn_lists(grouped, bits, number)
        if lists is not None:
            edges = edges.unionByName(_descend(lists, grouped)).unionByName(lists.drop("inside"))
        lists = _keep_nearest(edges, grouped).checkpoint()
        likely = lists.filter(~F.col("inside") & (F.col("cosine") >= min_cosine - 1e-5)).select("node", "other")
        links = _exact(likely, nodes, min_cosine).unionByName(unknown).unionByName(joined.toDF("node", "other"))
        joined = components(links, "node", "other").checkpoint()
        found = (_audit(grouped, min_cosine, number).join(joined, "node", "left")
                 .join(joined.select(F.col("node").alias("other"), F.col("component").alias("same")), "other", "left")
                 .select("node", "other", F.coalesce(F.col("component") == F.col("same"), F.lit(False)).alias("known")).checkpoint())
        recall = found.groupBy("other").agg(F.avg(F.col("known").cast("int")).alias("share")).agg(F.avg("share")).first()[0]
        unknown = found.filter(~F.col("known")).select("node", "other")
        before, n_groups = n_groups, total - joined.filter("node != component").count()
        settled = (before - n_groups) * 1000 <= before
        if (recall is None or recall >= min_recall) and (settled or n_groups == total):
            break
    else:
        if recall is not None and recall < min_recall:
            raise RuntimeError(f"only {recall:.3f} of the audited vectors' links are known after {MAX_ROUNDS} rounds")
    if not unknown.isEmpty():  # what the last audit has found counts too
        joined = components(unknown.unionByName(joined.toDF("node", "other")), "node", "other").checkpoint()
    counted = _count_links(nodes.join(joined, "node"), min_cosine)
    placed = named.select("key", "node").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = placed.filter("component IS NOT NULL").groupBy("component").agg(F.min("key").alias("least"))
    return (placed.join(least, "component", "left").join(counted, "node", "left").join(nodes.select("node", "copies"), "node", "left")
            .select(F.col("key").alias(key),
                    (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
                    F.coalesce("least", "key").alias("component_id"),
                    F.coalesce(F.col("key") == F.coalesce("least", "key"), F.lit(True)).alias("kept")))


def _exact(links: DataFrame, nodes: DataFrame, min_cosine: float) -> DataFrame:
    """Links whose cosine holds in double precision."""
    @F.arrow_udf("double")
    def cosine(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([float(_matrix(pa.array([a]))[0] @ _matrix(pa.array([b]))[0]) for a, b in zip(left.to_pylist(), right.to_pylist(), strict=True)], pa.float64())

    once = links.select(F.least("node", "other").alias("node"), F.greatest("node", "other").alias("other")).distinct()
    return (once.join(nodes.select("node", F.col("vector").alias("left")), "node")
            .join(nodes.select(F.col("node").alias("other"), F.col("vector").alias("right")), "other")
            .filter(cosine("left", "right") >= min_cosine).select("node", "other").checkpoint())

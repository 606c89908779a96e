"""Questions about every node of the site graph at once.

Edges are ``(source, target, kind)``. A hub, such as a popular tag, may touch a large part of all nodes, so
nothing here lists the pairs of a node's neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.session import checkpoint_root

DAMPING = 0.85
#: Steps between two looks at whether the scores still change.
STEPS = 4
#: Scores are done when a step changes none by more than this part of itself.
SMALLEST_CHANGE = 1e-5


def neighbours(edges: DataFrame) -> DataFrame:
    """Distinct undirected pairs of different nodes, both ways round: (a, b)."""
    pair = lambda a, b: edges.filter("source != target").select(F.col(a).alias("a"), F.col(b).alias("b"))
    return pair("source", "target").unionByName(pair("target", "source")).distinct()


def neighbourhoods(edges: DataFrame, seeds: DataFrame, depth: int) -> DataFrame:
    """Nodes within ``depth`` undirected hops of each seed, with the least number of hops: (seed, node, hops).

    One breadth-first search from all values of ``seeds.node`` together: each hop moves every frontier on
    and leaves out what its own seed has reached.
    """
    checkpoint_root(edges.sparkSession)
    near = neighbours(edges).checkpoint()
    reached = seeds.select(F.col("node").alias("seed"), "node", F.lit(0).alias("hops")).distinct()
    frontier = reached
    for hop in range(1, depth + 1):
        found = frontier.join(near, frontier["node"] == near["a"]).select("seed", F.col("b").alias("node")).distinct()
        frontier = found.join(reached, ["seed", "node"], "left_anti").withColumn("hops", F.lit(hop)).checkpoint()
        reached = reached.unionByName(frontier)
    return reached


def _triangles(near: DataFrame) -> DataFrame:
    """Every three nodes that all touch each other, once: (x, y, z).

    Each pair is listed under its node of fewer neighbours. No node then has more than the square root
    of twice the number of pairs in its list, so that joining lists with themselves stays small even at hubs.
    """
    degree = near.groupBy("a").agg(F.count("*").alias("n"))
    sized = near.join(degree, "a").join(degree.select(F.col("a").alias("b"), F.col("n").alias("m")), "b")
    listed = sized.filter(F.struct("n", "a") < F.struct(F.col("m").alias("n"), F.col("b").alias("a"))).select("a", "b", F.struct("m", "b").alias("rank")).checkpoint()
    one, two = listed.select("a", F.col("b").alias("y"), F.col("rank").alias("ry")), listed.select("a", F.col("b").alias("z"), F.col("rank").alias("rz"))
    open_ends = one.join(two, "a").filter("ry < rz").select(F.col("a").alias("x"), "y", "z")
    return open_ends.join(listed.select(F.col("a").alias("y"), F.col("b").alias("z")), ["y", "z"], "left_semi")


def local_graphs(edges: DataFrame, pages: DataFrame) -> DataFrame:
    """For each page the edges among itself and its neighbours: (page, source, target, kind).

    These are the edges that touch it, the loops of its neighbours, and for every triangle it is part of
    the edges on the other side. ``pages`` has the wanted nodes as ``page``; one without edges gives no row.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.select("source", "target", "kind").distinct().checkpoint()
    near = neighbours(edges).checkpoint()
    own = edges.select(F.explode(F.array_distinct(F.array("source", "target"))).alias("page"), "source", "target", "kind")
    loops = edges.filter("source = target").join(near, F.col("source") == F.col("b")).select(F.col("a").alias("page"), "source", "target", "kind")
    side = lambda page, u, v: F.struct(F.col(page).alias("page"), F.least(u, v).alias("low"), F.greatest(u, v).alias("high"))
    sides = _triangles(near).select(F.explode(F.array(side("x", "y", "z"), side("y", "x", "z"), side("z", "x", "y"))).alias("s")).select("s.*")
    sides = sides.join(pages.distinct(), "page", "left_semi")
    across = edges.select("*", F.least("source", "target").alias("low"), F.greatest("source", "target").alias("high"))
    facing = sides.join(across, ["low", "high"]).select("page", "source", "target", "kind")
    return own.unionByName(loops).join(pages.distinct(), "page", "left_semi").unionByName(facing)


def importance(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """PageRank of every node: (slug, score), summing to 1.

    ``links`` are (source, target), ``nodes`` has all nodes as ``slug``. What nodes without links pass on
    is spread evenly, as is the chance to jump; both scale all scores alike. So each step only adds what
    flows along links, and the scores are brought to the sum 1 at the end.
    """
    checkpoint_root(links.sparkSession)
    nodes = nodes.select("slug").distinct()
    links = links.select("source", "target").distinct().filter("source != target")
    links = links.join(links.groupBy("source").agg((F.lit(DAMPING) / F.count("*")).alias("share")), "source").checkpoint()
    scores = nodes.select("slug", F.lit(1.0).alias("flow"), F.lit(1.0).alias("score")).checkpoint()
    while True:
        for _ in range(STEPS):
            flow = (links.join(scores, links["source"] == scores["slug"]).groupBy("target")
                    .agg(F.sum(F.col("flow") * F.col("share")).alias("in")))
            scores = (scores.join(flow, scores["slug"] == flow["target"], "left")
                      .select("slug", F.coalesce("in", F.lit(0.0)).alias("flow"), (F.col("score") + F.coalesce("in", F.lit(0.0))).alias("score")))
        scores = scores.checkpoint()
        change, total = scores.agg(F.max(F.col("flow") / F.col("score")), F.sum("score")).first()
        if change is None or change < SMALLEST_CHANGE:
            return scores.select("slug", (F.col("score") / F.lit(total or 1.0)).alias("score"))

"""Questions about repeated passages are answered in little memory. The names are random numbers."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivulet.llm import repeats
from rivulet.llm.exchange import ask


def test_only_one_bucket_is_unpacked_at_a_time():
    names = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 1_000_000).astype(np.uint64) * np.uint64(2))
    parts = [(names, np.zeros(len(names), np.int64))]
    asked = [q for part in ((0, 0), (1, 0)) for q in ask(part, "bucket", parts, 64)]
    tracemalloc.start()
    try:
        found = sum(int(np.unpackbits(np.frombuffer(bits, np.uint8), count=size).sum())
                    for _, (_, _, _, size, bits) in repeats._answer(asked))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == 2 * len(names)  # each name is known to the other part
    assert peak < names.nbytes


@pytest.fixture
def fixed_plans(spark):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", before)


def test_no_task_needs_two_python_workers(spark, fixed_plans):
    """Each worker holds numpy and Arrow, and stays for later tasks."""
    docs = spark.range(9).select(F.col("id").alias("doc_id"), F.lit("the same words again " * 5).alias("text"))
    seen = []

    def workers(node) -> int:
        """How many the tasks need that run this node."""
        below = node.children()
        found = max([0, *(workers(below.apply(i)) for i in range(below.size()))])
        name = node.nodeName()
        found += "InArrow" in name or "Python" in name or "ExistingRDD" in name
        seen.append(found)
        return 0 if "Exchange" in name else found

    workers(repeats.remove_repeats(docs)._jdf.queryExecution().executedPlan())
    assert max(seen) == 1, seen

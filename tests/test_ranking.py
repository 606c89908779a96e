"""Row numbers of groups that span several tasks."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from rivulet.operators.ranking import add_row_numbers


def test_numbers_equal_a_sort_of_each_group(spark):
    rows = [(None if i % 11 == 0 else "hot" if i % 3 else f"g{i % 7}", (i * 37) % 1000, i) for i in range(1000)]
    df = spark.createDataFrame(rows, "g string, v int, id int").repartition(6)
    got = add_row_numbers(df, ["g"], [F.col("v").desc(), F.col("id")], "rank").collect()
    groups = defaultdict(list)
    for g, v, i in rows:
        groups[g].append((-v, i))
    wanted = {i: n for members in groups.values() for n, (_, i) in enumerate(sorted(members))}
    assert {r["id"]: r["rank"] for r in got} == wanted and got[0].__fields__ == ["g", "v", "id", "rank"]


def test_numbers_over_the_whole_table(spark):
    df = spark.range(500).repartition(7)
    assert all(r["id"] == r["n"] for r in add_row_numbers(df, [], [F.col("id")], "n").collect())
    assert add_row_numbers(df.limit(0), ["id"], [F.col("id")], "n").collect() == []

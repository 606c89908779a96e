"""Number the rows of very large groups with many tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.session import checkpoint_root

#: ``monotonically_increasing_id`` keeps the row's place in its partition in this many low bits.
PLACE_BITS = 33


def add_row_numbers(rows: DataFrame, within: Sequence[str], order: Sequence[Column], name: str) -> DataFrame:
    """Add the column ``name``: each row's number, from 0, in its group ``within`` and the given order.

    A window function puts a whole group into one task. Here the rows are dealt over the tasks by ranges
    of group and order, so that a group may span many of them; each task numbers its own rows, and the
    sizes of the ranges before it, a few rows per task, give the number to start from. End ``order`` with
    something unique, or numbers among equal rows are arbitrary. Null groups count as one group.
    """
    checkpoint_root(rows.sparkSession)
    keys = [F.col(f"`{c}`").asc_nulls_first() for c in within]
    placed = (rows.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
              .withColumn("_place", F.monotonically_increasing_id())
              .withColumn("_range", F.shiftright("_place", PLACE_BITS)).checkpoint())
    pieces = placed.groupBy(*within, "_range").agg(F.count("*").alias("_n"), F.min("_place").alias("_first"))
    earlier = Window.partitionBy(*within).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.select(*[F.col(f"`{c}`").alias(f"_key{i}") for i, c in enumerate(within)], F.col("_range").alias("_of"),
                           (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    same = placed["_range"] == starts["_of"]
    for i, c in enumerate(within):
        same &= placed[f"`{c}`"].eqNullSafe(starts[f"_key{i}"])
    return placed.join(starts, same).withColumn(name, F.col("_place") + F.col("_shift")).select(*rows.columns, name)

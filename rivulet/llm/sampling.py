"""Bounded samples of labelled rows, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def chosen_rows(rows: DataFrame, key: str, label: str, most: int) -> DataFrame:
    """About ``most`` rows at most, shared evenly among the labels.

    Rows are chosen by a hash of ``key``, so the sample is the same in every run.
    """
    counts = rows.groupBy(label).count()
    kinds = max(1, counts.count())
    draw = F.pmod(F.xxhash64(key, F.lit(11)), F.lit(1 << 30)) / (1 << 30)
    share = counts.select(F.col(label).alias("_label"), (F.lit(most / kinds) / F.col("count")).alias("_share"))
    # one row a label, so the texts stay where they are
    return (rows.join(F.broadcast(share), F.col(label) == F.col("_label")).filter(draw < F.col("_share"))
            .drop("_label", "_share"))


def in_one_partition(rows: DataFrame, key: str) -> DataFrame:
    """A bounded sample in one task, in an order that is the same in every run."""
    return rows.repartition(1).sortWithinPartitions(F.xxhash64(key, F.lit(12)), key)

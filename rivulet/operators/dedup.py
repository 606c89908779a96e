"""Last-wins deduplication by key.

``latest_by_key`` keeps, per key, the row with the greatest ordering tuple. It is a
partial aggregation of ``max(struct(order..., payload...))`` rather than a window:
Spark pre-aggregates it inside each task before the shuffle, so a hot key (a faulty
station reporting all day, or the null-id key of a date) reaches the reducer as one
row per task instead of all its rows. Ties in the ordering fall back to the payload
values, so the result never depends on partitioning. Null keys form one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    ``columns`` selects the carried columns (default: every non-key column); the output
    has the keys first, then the carried columns, order columns included.
    """
    keys = list(keys)
    order = list(order)
    carried = [c for c in (columns or df.columns) if c not in keys]
    rest = [c for c in carried if c not in order]
    packed = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)],
                      *[F.col(c).alias(f"p{i}") for i, c in enumerate(rest)])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    out = [F.col(k) for k in keys]
    for c in carried:
        field = f"o{order.index(c)}" if c in order else f"p{rest.index(c)}"
        out.append(F.col(f"_best.{field}").alias(c))
    return best.select(*out)


def union_evolving(*frames: DataFrame) -> DataFrame:
    """Append tables by column name, keeping duplicates; absent columns become null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out

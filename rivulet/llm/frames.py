"""Adding result columns to tables whose own column names are not known in advance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pack(df: DataFrame, **columns: Column) -> DataFrame:
    """The whole input row as the struct column ``row``, next to the named helper columns."""
    return df.select(F.struct("*").alias("row"), *[c.alias(name) for name, c in columns.items()])


def unpack(packed: DataFrame, *added: str) -> DataFrame:
    """The input's columns followed by ``added``.

    An input column with the name of an added one, in any case, gives way to it.
    """
    taken = {name.lower() for name in added}
    kept = [f for f in packed.schema["row"].dataType.names if f.lower() not in taken]
    return packed.select(*[F.col("row").getField(f).alias(f) for f in kept], *added)


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only, so that the result does not depend on a locale or Unicode version."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

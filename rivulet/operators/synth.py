"""Load-test drops and fault injection with deterministic, partition-free draws.

Every random draw is a hash of (seed, row key, field name) mapped to [0, 1), so a
row's values never depend on partitioning, task order or retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Fault rates of a generated drop: bad status, negative count, then NaN (which overrides).
P_BAD_STATUS = 0.10
P_NEGATIVE = 0.05
P_NAN = 0.05
MAX_SLOTS = 50
STATUSES = ("libre", "ocupado")


def draw(seed: int, keys: Sequence[Column], field: str) -> Column:
    """Uniform [0, 1) draw for one field of one row."""
    h = F.xxhash64(F.lit(seed), *keys, F.lit(field))
    return (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(float(1 << 53))


def pick_int(u: Column, low: int, high: int) -> Column:
    """Integer uniform on [low, high] from a [0, 1) draw."""
    return (F.floor(u * F.lit(high - low + 1)) + F.lit(low)).cast("long")


def synthesize(spark: SparkSession, n: int, districts: Sequence[str], seed: int = 42) -> DataFrame:
    """``n`` dirty observations with ids '1'..'n' and the generator's fault rates."""
    ids = spark.range(1, n + 1).select(F.col("id").cast("string").alias("id"))
    key = [F.col("id")]
    district = F.element_at(F.array(*[F.lit(d) for d in districts]), pick_int(draw(seed, key, "barrio"), 1, len(districts)).cast("int"))
    status = F.when(draw(seed, key, "estado_fault") < P_BAD_STATUS, F.lit("invalido")).otherwise(
        F.when(draw(seed, key, "estado") < 0.5, F.lit(STATUSES[0])).otherwise(F.lit(STATUSES[1])))
    slots = pick_int(draw(seed, key, "slots"), 0, MAX_SLOTS).cast("string")
    slots = F.when(draw(seed, key, "slots_negative") < P_NEGATIVE,
                   (-pick_int(draw(seed, key, "slots_negative_value"), 1, 5)).cast("string")).otherwise(slots)
    slots = F.when(draw(seed, key, "slots_nan") < P_NAN, F.lit("NaN")).otherwise(slots)
    return ids.select("id", district.alias("barrio"), status.alias("estado"), slots.alias("slots_libres"))


def inject_faults(df: DataFrame, keys: Sequence[str] = ("id", "extraction_date"), seed: int = 42) -> DataFrame:
    """Dirty a clean table: 10% bad status, 5% negative count, then 5% NaN (overrides)."""
    key = [F.col(k) for k in keys]
    status = F.when(draw(seed, key, "estado") < P_BAD_STATUS, F.lit("invalido")).otherwise(F.col("estado"))
    slots = F.col("slots_libres").cast("string")
    slots = F.when(draw(seed, key, "slots_negative") < P_NEGATIVE,
                   (-pick_int(draw(seed, key, "slots_negative_value"), 1, 5)).cast("string")).otherwise(slots)
    slots = F.when(draw(seed, key, "slots_nan") < P_NAN, F.lit("NaN")).otherwise(slots)
    return df.withColumns({"estado": status, "slots_libres": slots})


def as_json_line(df: DataFrame) -> DataFrame:
    """One JSON object per row; counts that are integers are written as JSON numbers."""
    head = F.regexp_replace(F.to_json(F.struct("id", "barrio", "estado")), r"\}$", "")
    numeric = F.col("slots_libres").rlike(r"^-?[0-9]+$")
    quoted = F.regexp_replace(F.to_json(F.array("slots_libres")), r"^\[|\]$", "")
    value = F.when(numeric, F.col("slots_libres")).otherwise(quoted)
    return df.select(F.concat(head, F.lit(',"slots_libres":'), value, F.lit("}")).alias("value"))

"""Validation rules for station observations and the valid / quarantine split.

A rule is a ``(code, failing_condition)`` pair over columns; the reason of a row is the
``;``-joined codes of its failing rules in rule order, ``''`` when none fails.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.numbers import is_negative_literal, truncated_long

# The only valid station statuses, compared exactly (case, spaces and Unicode form count).
VALID_STATUSES = ("libre", "ocupado")
# Rule codes, in the order they are joined.
ESTADO_INVALIDO = "estado_invalido"
SLOTS_NO_NUMERICO = "slots_no_numerico"
SLOTS_NEGATIVO = "slots_negativo"
REASON_CODES = (ESTADO_INVALIDO, SLOTS_NO_NUMERICO, SLOTS_NEGATIVO)


def not_in_domain(value: Column, allowed: Sequence[str]) -> Column:
    """Fails unless the value is exactly one of ``allowed``; null fails too."""
    return ~F.coalesce(value.isin(*allowed), F.lit(False))


def station_rules(estado: str = "estado", slots: str = "slots_libres", value: str = "slots_value") -> list[tuple[str, Column]]:
    """The three observation rules, in reason order; ``value`` holds the number in ``slots``, or null."""
    number = F.col(value)
    return [
        (ESTADO_INVALIDO, not_in_domain(F.col(estado), VALID_STATUSES)),
        (SLOTS_NO_NUMERICO, number.isNull()),
        (SLOTS_NEGATIVO, (number < 0) | ((number == 0) & is_negative_literal(F.col(slots)))),
    ]


def reason_column(rules: Sequence[tuple[str, Column]]) -> Column:
    return F.concat_ws(";", *[F.when(cond, F.lit(code)) for code, cond in rules])


def with_reasons(df: DataFrame, rules: Sequence[tuple[str, Column]] | None = None,
                 slots: str = "slots_libres") -> DataFrame:
    """Add ``_quarantine_reason`` and the typed ``slots_value`` (null unless numeric)."""
    typed = df.withColumn("slots_value", truncated_long(F.col(slots)))
    reasons = reason_column(rules if rules is not None else station_rules(slots=slots))
    return typed.withColumn("_quarantine_reason", reasons)


def valid_rows(checked: DataFrame, slots: str = "slots_libres") -> DataFrame:
    """Rows without a reason, the count typed as its truncated bigint."""
    return (checked.filter(F.col("_quarantine_reason") == "")
            .withColumn(slots, F.col("slots_value"))
            .drop("_quarantine_reason", "slots_value"))


def rejected_rows(checked: DataFrame) -> DataFrame:
    """Rows with a reason; payload values stay the raw text."""
    return checked.filter(F.col("_quarantine_reason") != "").drop("slots_value")


def split_valid(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected) rows of a checked table."""
    return valid_rows(checked), rejected_rows(checked)

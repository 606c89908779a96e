"""Date helpers for drop file names and stored layer text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Drop files carry their snapshot date as 8 digits right after this prefix.
FILE_DATE_PATTERN = r"estaciones_(\d{8})"
# Text layouts written into the all-text bronze layer.
BRONZE_TS_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX"
BRONZE_BATCH_TS_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"


def ts_literal(value: dt.datetime) -> Column:
    """A UTC instant as a timestamp literal, independent of the Python process zone."""
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(value.strftime("%Y-%m-%dT%H:%M:%S.%fZ")).cast("timestamp")


def date_literal(value: dt.date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def name_date(file_name: Column, pattern: str = FILE_DATE_PATTERN) -> Column:
    """The real calendar date after the prefix in a file name, else null.

    ``try_to_date`` rejects impossible dates such as 20251340 or 20250931.
    """
    digits = F.regexp_extract(file_name, pattern, 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def extraction_date(file_name: Column, fallback: Column,
                    pattern: str = FILE_DATE_PATTERN) -> Column:
    """Snapshot date of a drop file: the date in its name, else ``fallback``."""
    return F.coalesce(name_date(file_name, pattern), fallback)


def parse_layer_ts(text: Column) -> Column:
    """Read a stored ``yyyy-MM-dd HH:mm:ss[.ffffff]+00:00`` text as a timestamp."""
    return F.coalesce(F.try_to_timestamp(text, F.lit(BRONZE_TS_FORMAT)),
                      F.try_to_timestamp(text, F.lit(BRONZE_BATCH_TS_FORMAT)))


def parse_layer_date(text: Column) -> Column:
    return F.when(text.rlike(r"\A\d{4}-\d{2}-\d{2}\z"), F.try_to_date(text, DATE_FORMAT))

"""Drop folder sources: raw lines of JSON Lines snapshot files, parsed with lineage.

A drop folder is modelled as a table of lines ``(file_name, line_no, line,
arrived_at)``. It comes either from a table that already holds those lines or from
real files read with Spark's text source (``read_drop_folder``). Everything after
that works on the line table, so batch, replay and streaming share one parser.

Parsing rule: a line counts when, trimmed, it is exactly one JSON object written
with double quotes. The parser wraps each line as ``[line,{}]`` and asks for an
array of exactly two objects: trailing junk, a second object, an array, a bare
scalar, single quotes, an unquoted NaN or a truncated object all fail that test.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.context import RunContext
from rivulet.functions.dates import date_literal, extraction_date, ts_literal

# Payload fields every observation is read with; values are kept as text.
PAYLOAD_FIELDS = ("id", "barrio", "estado", "slots_libres")
# Strict JSON: double quotes only, no NaN/Infinity tokens.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
               "mode": "PERMISSIVE"}
LINEAGE_COLUMNS = ("_ingest_ts", "_source_file", "_batch_id", "extraction_date")
LINE_COLUMNS = ("file_name", "line_no", "line", "arrived_at")


def drop_folder(lines: DataFrame, suffix: str = ".json") -> DataFrame:
    """Keep the lines of files a ``*.json`` reader would pick up (case-sensitive)."""
    return lines.filter(F.col("file_name").endswith(suffix))


def read_drop_folder(spark: SparkSession, path: str, glob: str = "*.json") -> DataFrame:
    """Read a real folder of drop files into the line table (not recursive).

    ``arrived_at`` is the file's modification time. ``line_no`` is a position key
    that grows with the line's place in its file: the split's byte offset plus the
    record index inside the task, which is exact for files read in one split.
    """
    raw = (spark.read.option("pathGlobFilter", glob).text(path)
           .select(F.col("value").alias("line"),
                   F.col("_metadata.file_name").alias("_encoded_name"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.col("_metadata.file_modification_time").alias("arrived_at"),
                   F.monotonically_increasing_id().alias("_mono"),
                   F.spark_partition_id().alias("_part")))
    position = F.col("_block") + (F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33))
    return raw.select(decoded_file_name(F.col("_encoded_name")).alias("file_name"),
                      (position + 1).alias("line_no"), "line", "arrived_at")


def decoded_file_name(encoded: Column) -> Column:
    """Undo the percent-encoding of ``_metadata.file_name`` without turning '+' into ' '."""
    return F.coalesce(F.try_url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B"))), encoded)


# Key of the object that is put after each line, to see that the line is one whole object.
END_MARK = "\u2402end-of-line"


# Literals that a JSON parser may write differently: exponents, closing zeros, minus zero, many digits.
REWRITTEN_NUMBER = r"\d[eE]|-0|\.\d*0(?!\d)|\.\d{15}"
FLAT_OBJECT = r"\A\s*\{(?:[^\"{\[]|\"(?:[^\"\\]|\\.)*+\")*+\z"
# From the end of the last match on: anything but a number, whole strings included, and the JSON number after it.
NEXT_NUMBER = r"\G((?:[^\"\d-]|\"(?:[^\"\\]|\\.)*+\")*+)(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)(?![\d.eE+-])"


def with_exact_numbers(line: Column) -> Column:
    """Quote the numbers of a flat object where parsing would change how they are written.

    ``3.90`` and ``1e3`` then come back as they stand in the line. Numbers inside nested values don't.
    """
    return F.when(line.rlike(REWRITTEN_NUMBER) & line.rlike(FLAT_OBJECT), F.regexp_replace(line, NEXT_NUMBER, '$1"$2"')).otherwise(line)


def object_fields(line: Column, fields: Sequence[str]) -> Column:
    """Array parse of the line and an end mark; a valid line yields exactly these two structs.

    The fields are named by position (``f0``, ``f1``, ...), so keys may differ in case only or
    hold a dot. The last field is the end mark's.
    """
    schema = T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in (*fields, END_MARK)]))
    wrapped = F.concat(F.lit("["), with_exact_numbers(line), F.lit(f',{{"{END_MARK}":"1"}}]'))
    named = ",".join(f"f{i}:string" for i in range(len(fields))) + ("," if fields else "")
    return F.from_json(wrapped, schema, STRICT_JSON).cast(f"array<struct<{named}end:string>>")


def is_object_line(line: Column, parsed: Column) -> Column:
    """True when the trimmed line is exactly one JSON object."""
    return F.coalesce(line.rlike(r"\A\s*\{") & (F.size(parsed) == 2) & F.get(parsed, F.lit(1))["end"].isNotNull(), F.lit(False))


def is_blank(line: Column) -> Column:
    return line.rlike(r"\A\s*\z")


def parse_lines(lines: DataFrame, fields: Sequence[str] = PAYLOAD_FIELDS,
                keep: Sequence[str] = ("file_name", "line_no", "arrived_at")) -> DataFrame:
    """Parsed objects of a line table: ``keep`` columns plus one text column per field.

    Numbers and booleans stay as written; null or missing fields are null.
    The parse runs once per line: the array sits below a generator, so the filter on
    its size is not re-evaluated against a second copy of ``from_json``.
    """
    parsed = object_fields(F.col("line"), fields)
    staged = lines.select(*keep, F.col("line"), parsed.alias("_objs"))
    one = F.when(is_object_line(F.col("line"), F.col("_objs")), F.slice("_objs", 1, 1))
    exploded = staged.select(*keep, F.explode(one).alias("_obj"))
    return exploded.select(*keep, *[F.col("_obj")[f"f{i}"].alias(f) for i, f in enumerate(fields)])


def classify_lines(lines: DataFrame, fields: Sequence[str] = PAYLOAD_FIELDS,
                   keep: Sequence[str] = ("file_name", "line_no", "arrived_at")) -> DataFrame:
    """Every line with ``_kind`` ('object', 'blank' or 'corrupt') and its fields.

    Meant to be persisted: parsed rows and corrupt counts then come from one parse.
    """
    parsed = object_fields(F.col("line"), fields)
    staged = lines.select(*keep, "line", parsed.alias("_objs"))
    kind = (F.when(is_object_line(F.col("line"), F.col("_objs")), "object")
            .when(is_blank(F.col("line")), "blank").otherwise("corrupt"))
    obj = F.when(kind == "object", F.element_at("_objs", 1))
    return staged.select(*keep, kind.alias("_kind"), *[obj[f"f{i}"].alias(f) for i, f in enumerate(fields)])


def corrupt_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines that are not exactly one JSON object, text unchanged."""
    parsed = object_fields(F.col("line"), ("id",))
    return (lines.filter(~is_blank(F.col("line")) & ~is_object_line(F.col("line"), parsed))
            .select("file_name", "line_no", "line"))


def with_lineage(parsed: DataFrame, ctx: RunContext,
                 fallback_date: Column | None = None) -> DataFrame:
    """Add ingest time, source file (replacing any payload field), batch id and date."""
    fallback = fallback_date if fallback_date is not None else date_literal(ctx.run_date)
    return parsed.withColumns({
        "_ingest_ts": ts_literal(ctx.ingest_ts),
        "_source_file": F.col("file_name"),
        "_batch_id": F.lit(ctx.batch_id),
        "extraction_date": extraction_date(F.col("file_name"), fallback),
    })


def parse_drops(lines: DataFrame, ctx: RunContext, fields: Sequence[str] = PAYLOAD_FIELDS,
                fallback_date: Column | None = None) -> DataFrame:
    """The parsed, lineage-stamped drop table of one run.

    Output: payload fields, lineage columns, and the line position columns
    ``file_name``, ``line_no``, ``arrived_at`` used for deterministic last-wins.
    """
    keep = tuple(c for c in ("file_name", "line_no", "arrived_at") if c in lines.columns)
    return with_lineage(parse_lines(lines, fields, keep), ctx, fallback_date)


def file_extraction_dates(lines: DataFrame, run_date) -> DataFrame:
    """One row per file with its snapshot date (name date, else the run date)."""
    return (lines.select("file_name").distinct()
            .select("file_name", extraction_date(F.col("file_name"),
                                                 date_literal(run_date)).alias("extraction_date")))


def object_keys(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, keys)`` for each parsed object: its distinct top-level keys."""
    parsed = object_fields(F.col("line"), ("id",))
    return (lines.filter(is_object_line(F.col("line"), parsed))
            .select("file_name", "line_no",
                    F.array_distinct(F.json_object_keys(F.trim(F.col("line")))).alias("keys")))


def first_places(lines: DataFrame) -> DataFrame:
    """``(key, first)``: the first file and line of every top-level key."""
    per_file = (object_keys(lines).select("file_name", "line_no", F.explode("keys").alias("key"))
                .groupBy("key", "file_name").agg(F.min("line_no").alias("line_no")))  # a number, so that nothing is sorted
    return per_file.groupBy("key").agg(F.min(F.struct("file_name", "line_no")).alias("first"))


def discover_fields(lines: DataFrame) -> list[str]:
    """All top-level keys of parsed objects, in first-seen-name order.

    Only the distinct key names reach the driver; the scan itself is distributed
    and pre-aggregated per task.
    """
    rows = first_places(lines).orderBy("first", "key").collect()
    return [r["key"] for r in rows]


def union_by_field_name(lines: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """Every parsed object with one text column per key found in any object.

    Files whose field sets differ over time line up by field name; a key absent from
    an object is null. Pass ``fields`` to skip the discovery pass.
    """
    if fields is None:
        fields = discover_fields(lines)
    return parse_lines(lines, fields, ("file_name", "line_no"))

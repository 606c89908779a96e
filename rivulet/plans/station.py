"""Station observation jobs over a drop folder held as a line table.

Each public function ``name(spark, tables_dir)`` reads the tables it needs from
``tables_dir`` (``drop_lines``, ``bronze_prior``, ``ingest_runs``) and returns one
DataFrame. Composable building blocks (``parsed``, ``checked``, ``silver_of`` ...)
take DataFrames so that the batch job, the replay and the stream share them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.context import CATALOGUE_CONTEXT, RunContext
from rivulet.functions.dates import date_literal, name_date
from rivulet.functions.numbers import exact_mean, is_decimal_literal, round_half_even, truncated_long
from rivulet.operators.dedup import latest_by_key, union_evolving
from rivulet.operators.quality import REASON_CODES, rejected_rows, valid_rows, with_reasons
from rivulet.session import spread, table_path, work_folder
from rivulet.sources import drops, layers

SILVER_KEYS = ("id", "extraction_date")
SILVER_COLUMNS = ("id", "extraction_date", "barrio", "estado", "slots_libres",
                  "_ingest_ts", "_source_file", "_batch_id")
QUARANTINE_COLUMNS = ("id", "barrio", "estado", "slots_libres", "_ingest_ts", "_source_file",
                      "_batch_id", "extraction_date", "ingest_date", "_quarantine_reason")


# ---------------------------------------------------------------- building blocks

def read_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The drop folder: lines of files a ``*.json`` reader picks up."""
    lines = spark.read.parquet(table_path(tables_dir, "drop_lines"))
    return spread(drops.drop_folder(lines.select(*drops.LINE_COLUMNS)))


def parsed(lines: DataFrame, ctx: RunContext = CATALOGUE_CONTEXT) -> DataFrame:
    return drops.parse_drops(lines, ctx)


def checked(parsed_df: DataFrame) -> DataFrame:
    """Parsed rows with ``_quarantine_reason`` and the typed ``slots_value``."""
    return with_reasons(parsed_df)


def silver_of(checked_df: DataFrame, order=("file_name", "line_no"), extra=()) -> DataFrame:
    """Latest valid row per (id, extraction_date); keeps the order columns for upserts.

    ``extra`` payload columns (for example ``capacidad``) ride along with the winner.
    """
    valid = valid_rows(checked_df)
    cols = [c for c in (*SILVER_COLUMNS, *extra, *order) if c not in SILVER_KEYS]
    return latest_by_key(valid, SILVER_KEYS, order, columns=list(dict.fromkeys(cols)))


def gold_of(silver: DataFrame) -> DataFrame:
    """Mean free docks per non-null district, rounded half to even at 2 decimals."""
    return (silver.filter(F.col("barrio").isNotNull())
            .groupBy("barrio")
            .agg(round_half_even(exact_mean(F.col("slots_libres"))).alias("disponibilidad_media")))


def quarantine_of(checked_df: DataFrame) -> DataFrame:
    return (rejected_rows(checked_df)
            .withColumn("ingest_date", F.to_date(F.col("_ingest_ts")))
            .select(*QUARANTINE_COLUMNS))


def silver_frame(spark: SparkSession, tables_dir: str,
                 ctx: RunContext = CATALOGUE_CONTEXT) -> DataFrame:
    return silver_of(checked(parsed(read_lines(spark, tables_dir), ctx)))


# ---------------------------------------------------------------- parsing queries

def drop_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed drop lines with lineage; corrupt lines are skipped, not fatal."""
    return parsed(read_lines(spark, tables_dir)).select(*drops.PAYLOAD_FIELDS, *drops.LINEAGE_COLUMNS)


def corrupt_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-blank lines that are not exactly one JSON object."""
    return drops.corrupt_lines(read_lines(spark, tables_dir))


def extraction_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot date of each drop file, from its name or the run date."""
    return drops.file_extraction_dates(read_lines(spark, tables_dir), CATALOGUE_CONTEXT.run_date)


def observation_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failing rule codes of every parsed line, with the typed count."""
    return checked(parsed(read_lines(spark, tables_dir))).select(
        "file_name", "line_no", "_quarantine_reason", "slots_value")


def valid_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines passing all rules, count typed, repeats kept."""
    return valid_rows(checked(parsed(read_lines(spark, tables_dir)))).select(
        "id", "barrio", "estado", "slots_libres", "_source_file", "extraction_date")


def drop_schema_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parsed object, with one text column per top-level key of any object.

    Columns: file name, line number, the payload fields, then the other keys in name
    order with '_'-prefixed keys last.
    """
    lines = read_lines(spark, tables_dir)
    fields = drops.discover_fields(lines)
    known = [f for f in drops.PAYLOAD_FIELDS if f in fields]
    others = sorted((f for f in fields if f not in known), key=lambda k: (k.startswith("_"), k))
    ordered = known + others
    return drops.union_by_field_name(lines, ordered)


def drop_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file and top-level key: objects carrying the key and their share."""
    keys = drops.object_keys(read_lines(spark, tables_dir))
    per_file = keys.groupBy("file_name").agg(F.count(F.lit(1)).alias("_objects"))
    per_key = (keys.select("file_name", F.explode("keys").alias("field"))
               .groupBy("file_name", "field").agg(F.count(F.lit(1)).alias("objects")))
    return (per_key.join(per_file, "file_name")
            .select("file_name", "field", "objects",
                    (F.col("objects") / F.col("_objects")).alias("share")))


# ---------------------------------------------------------------- layers

def quarantine_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines stored as JSON Lines under the run date, read back."""
    ctx = CATALOGUE_CONTEXT
    rejected = quarantine_of(checked(parsed(read_lines(spark, tables_dir), ctx)))
    root = work_folder(spark, "quarantine")
    written = write_quarantine_if_any(rejected, root, ctx)
    if not written:
        return spark.createDataFrame([], quarantine_schema())
    return read_quarantine(spark, root, ctx.run_date)


def quarantine_schema() -> T.StructType:
    types = {"_ingest_ts": T.TimestampType(), "extraction_date": T.DateType(),
             "ingest_date": T.DateType()}
    return T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in QUARANTINE_COLUMNS])


def write_quarantine_if_any(rejected: DataFrame, root: str, ctx: RunContext) -> bool:
    if rejected.isEmpty():
        return False
    layers.write_quarantine(rejected, root, ctx.run_date)
    return True


def read_quarantine(spark: SparkSession, root: str, run_date) -> DataFrame:
    schema = quarantine_schema().add("run_date", T.DateType())
    return (spark.read.schema(schema).json(root)
            .filter(F.col("run_date") == date_literal(run_date))
            .select(*QUARANTINE_COLUMNS))


def silver_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest valid observation per station-day, written as the silver table."""
    silver = silver_frame(spark, tables_dir)
    root = work_folder(spark, "silver")
    layers.write_silver(spark, silver, root)
    return layers.read_silver(spark, root).select(*SILVER_COLUMNS)


def gold_district_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean free docks per district over silver, stored as the run date's gold snapshot."""
    gold = gold_of(silver_frame(spark, tables_dir))
    root = work_folder(spark, "gold")
    layers.write_gold(gold, root, CATALOGUE_CONTEXT.run_date)
    return (spark.read.parquet(root)
            .filter(F.col("run_date") == date_literal(CATALOGUE_CONTEXT.run_date))
            .select("barrio", "disponibilidad_media"))


def bronze_batch(parsed_df: DataFrame) -> DataFrame:
    """Parsed batch rows ready for the bronze merge (typed, with ordering columns)."""
    return parsed_df.withColumn("ingest_date", F.to_date(F.col("_ingest_ts")))


BRONZE_ORDER = ("_ts", "_batch_id", "_file", "_line", "_ingest_ts", "_source_file",
                "barrio", "estado", "slots_libres", "extraction_date", "ingest_date")


def _newest_bronze(rows: DataFrame) -> DataFrame:
    """One all-text row per (id, date): the newest, then the last of its files and lines."""
    return latest_by_key(rows, ["id", "_date"], BRONZE_ORDER,
                         columns=[*layers.BRONZE_COLUMNS, "_ts", "_file", "_line"]).select(*layers.BRONZE_COLUMNS)


def _batch_rows(batch: DataFrame) -> DataFrame:
    order_cols = {"_ts": F.col("_ingest_ts"), "_date": F.col("extraction_date"),
                  "_file": F.col("file_name"), "_line": F.col("line_no")}
    return layers.as_bronze_text(batch.withColumns(order_cols), extra=list(order_cols))


def _stored_rows(text: DataFrame) -> DataFrame:
    typed = layers.bronze_typed(text.select(*layers.BRONZE_COLUMNS), keep_raw=True)
    return typed.select(
        *[F.col(c) for c in layers.BRONZE_COLUMNS if c not in ("_ingest_ts", "extraction_date", "ingest_date")],
        F.col("_ingest_ts").alias("_ts"), F.col("extraction_date").alias("_date"),
        F.lit(None).cast("string").alias("_file"), F.lit(None).cast("long").alias("_line"),
        F.col("_raw_ts").alias("_ingest_ts"), F.col("_raw_date").alias("extraction_date"),
        F.col("_raw_ingest_date").alias("ingest_date"))


def newest_of_batch(batch: DataFrame) -> DataFrame:
    """The batch's last row per (id, extraction_date), rendered as bronze text."""
    return _newest_bronze(_batch_rows(batch))


def newest_stored(text: DataFrame) -> DataFrame:
    """An older bronze table reduced to its newest row per (id, extraction_date)."""
    return _newest_bronze(_stored_rows(text))


def merge_bronze(prior_text: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch into bronze: per (id, extraction_date) the newest row wins.

    Prior rows keep their stored text; batch rows are rendered as bronze text.
    """
    rows = _batch_rows(batch)
    return _newest_bronze(rows if prior_text is None else union_evolving(rows, _stored_rows(prior_text)))


def bronze_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the current batch into the prior bronze layer and store a new version."""
    prior = spark.read.parquet(table_path(tables_dir, "bronze_prior")).select(*layers.BRONZE_COLUMNS)
    root = work_folder(spark, "bronze")
    batch = bronze_batch(parsed(read_lines(spark, tables_dir)))
    existing = layers.read_bronze(spark, root)
    merged = merge_bronze(existing if existing is not None else prior, batch)
    layers.write_bronze(spark, merged, root)
    return layers.read_bronze(spark, root)


def bronze_typed_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The all-text bronze layer read back with timestamp and dates restored."""
    prior = spark.read.parquet(table_path(tables_dir, "bronze_prior")).select(*layers.BRONZE_COLUMNS)
    return layers.bronze_typed(prior)


# ---------------------------------------------------------------- report figures

def status_counts_of(silver: DataFrame) -> DataFrame:
    counts = silver.groupBy("estado").agg(F.count(F.lit(1)).alias("count"))
    rank = F.row_number().over(_global_order(F.desc("count"), F.asc("estado")))
    return counts.withColumn("rank", rank)


def _global_order(*cols):
    from pyspark.sql import Window
    return Window.orderBy(*cols)


def status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean station-days per status, largest first."""
    return status_counts_of(silver_frame(spark, tables_dir))


def report_context_of(silver: DataFrame, batch_id: str) -> DataFrame:
    """Batch id, sorted distinct source files and the analysed period (no row if empty)."""
    return (silver.agg(F.array_join(F.array_sort(F.collect_set("_source_file")), ", ").alias("fuentes"),
                       F.min("extraction_date").alias("_first"),
                       F.max("extraction_date").alias("_last"),
                       F.count(F.lit(1)).alias("_rows"))
            .filter(F.col("_rows") > 0)
            .select(F.lit(batch_id).alias("id_batch"), "fuentes",
                    F.date_format("_first", "yyyy-MM-dd").alias("periodo_inicio"),
                    F.date_format("_last", "yyyy-MM-dd").alias("periodo_fin")))


def report_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report header: batch id, source files behind clean rows, analysed period."""
    return report_context_of(silver_frame(spark, tables_dir), CATALOGUE_CONTEXT.batch_id)


# ---------------------------------------------------------------- analytics over silver

def district_daily_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean free docks per (date, district) for trend charts."""
    silver = silver_frame(spark, tables_dir).filter(F.col("barrio").isNotNull())
    return (silver.groupBy("extraction_date", "barrio")
            .agg(F.count(F.lit(1)).alias("stations"),
                 round_half_even(exact_mean(F.col("slots_libres"))).alias("disponibilidad_media")))


def station_day_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stations and districts with a valid observation per snapshot date."""
    silver = silver_frame(spark, tables_dir)
    return (silver.groupBy("extraction_date")
            .agg(F.count_distinct("id").alias("stations"),
                 F.count_distinct("barrio").alias("districts"),
                 F.count(F.lit(1)).alias("rows")))


def district_status_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occupied share of station-days per district."""
    silver = silver_frame(spark, tables_dir).filter(F.col("barrio").isNotNull())
    counts = silver.groupBy("barrio").agg(
        F.count_if(F.col("estado") == "libre").alias("libre"),
        F.count_if(F.col("estado") == "ocupado").alias("ocupado"))
    return counts.withColumn("ocupado_share",
                             F.col("ocupado") / (F.col("libre") + F.col("ocupado")))


def station_latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's most recent valid observation and how many days it reported."""
    silver = silver_frame(spark, tables_dir).filter(F.col("id").isNotNull())
    latest = silver.groupBy("id").agg(
        F.max(F.struct("extraction_date", "barrio", "estado", "slots_libres")).alias("_l"),
        F.count(F.lit(1)).alias("days_reported"))
    return latest.select("id", "_l.extraction_date", "_l.barrio", "_l.estado", "_l.slots_libres",
                         "days_reported")


def station_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose status differs from the same station's previous snapshot date."""
    from pyspark.sql import Window
    silver = silver_frame(spark, tables_dir).filter(F.col("id").isNotNull())
    w = Window.partitionBy("id").orderBy("extraction_date")
    with_prev = silver.select("id", "extraction_date", "estado",
                              F.lag("extraction_date").over(w).alias("previous_date"),
                              F.lag("estado").over(w).alias("previous_estado"))
    return with_prev.filter(F.col("previous_date").isNotNull()
                            & ~F.col("estado").eqNullSafe(F.col("previous_estado")))


def station_full_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken runs of days on which a station had no free dock.

    Full days that follow each other share the difference between date and row number.
    """
    from pyspark.sql import Window
    full = silver_frame(spark, tables_dir).filter(F.col("id").isNotNull() & (F.col("slots_libres") == 0))
    place = F.row_number().over(Window.partitionBy("id").orderBy("extraction_date"))
    return (full.withColumn("_run", F.date_sub("extraction_date", place)).groupBy("id", "_run")
            .agg(F.min("extraction_date").alias("first_date"), F.max("extraction_date").alias("last_date"),
                 F.count(F.lit(1)).alias("days"), F.max_by("barrio", "extraction_date").alias("barrio")).drop("_run"))


def duplicate_observation_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-days reported by more than one valid line, with conflict counts."""
    valid = valid_rows(checked(parsed(read_lines(spark, tables_dir))))
    return (valid.groupBy("id", "extraction_date")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.size(F.collect_set("_source_file")).cast("long").alias("files"),
                 F.size(F.collect_set(F.struct("barrio", "estado", "slots_libres"))).cast("long").alias("distinct_values"))
            .filter(F.col("lines") > 1))


def district_station_count_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct stations per district with a mergeable HLL sketch.

    Each task builds a small sketch per district and only sketches are shuffled.
    With lgK = 12 the estimate is within about 1.6% (one standard error) and small
    districts are counted from the sketch's coupon list, which is exact in practice.
    """
    valid = valid_rows(checked(parsed(read_lines(spark, tables_dir))))
    sketch = F.hll_sketch_agg(F.col("id"), 12)
    return (valid.filter(F.col("barrio").isNotNull())
            .groupBy("barrio").agg(F.hll_sketch_estimate(sketch).alias("stations_approx")))


def quarantine_reason_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines failing each rule per snapshot date, and their share of parsed lines."""
    rows = checked(parsed(read_lines(spark, tables_dir))).select("extraction_date", "_quarantine_reason")
    per_date = rows.groupBy("extraction_date").agg(F.count(F.lit(1)).alias("_parsed"),
                                                  *[F.count_if(F.col("_quarantine_reason").contains(c)).alias(c)
                                                    for c in REASON_CODES])
    stacked = per_date.select("extraction_date", "_parsed", F.explode(F.array(*[
        F.struct(F.lit(c).alias("reason"), F.col(c).alias("lines")) for c in REASON_CODES])).alias("_r"))
    return (stacked.filter(F.col("_r.lines") > 0)
            .select("extraction_date", F.col("_r.reason").alias("reason"), F.col("_r.lines").alias("lines"),
                    (F.col("_r.lines") / F.col("_parsed")).alias("share")))


def late_drop_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that landed more than a day after the date in their name."""
    lines = read_lines(spark, tables_dir)
    files = lines.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"),
                                          F.count(F.lit(1)).alias("lines"))
    dated = files.withColumn("extraction_date", name_date(F.col("file_name")))
    lag = F.datediff(F.to_date("arrived_at"), F.col("extraction_date"))
    return (dated.filter(F.col("extraction_date").isNotNull() & (lag > 1))
            .select("file_name", "extraction_date", "arrived_at", lag.cast("int").alias("lag_days"), "lines"))


def layer_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot date: parsed lines split into silver rows, duplicates and quarantine.

    One aggregation: silver rows of a date are the distinct station keys among its
    valid lines (the null id is one key), so no second pass over the lines is needed.
    """
    chk = checked(parsed(read_lines(spark, tables_dir)))
    valid = F.col("_quarantine_reason") == ""
    counts = chk.groupBy("extraction_date").agg(
        F.count(F.lit(1)).alias("parsed"),
        F.count_if(~valid).alias("quarantined"),
        F.count_distinct(F.when(valid, F.struct("id"))).alias("silver"))
    n_valid = F.col("parsed") - F.col("quarantined")
    return counts.select("extraction_date", "parsed", n_valid.alias("valid"), "silver",
                         (n_valid - F.col("silver")).alias("duplicates"), "quarantined")


# ---------------------------------------------------------------- optional payload fields

def station_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest reported position of each station, for the station map.

    Uses valid lines whose ``lat`` and ``lon`` are decimal literals within range; the
    winner is the latest snapshot date, then the greatest (file_name, line_no).
    """
    fields = (*drops.PAYLOAD_FIELDS, "lat", "lon")
    valid = valid_rows(with_reasons(drops.parse_drops(read_lines(spark, tables_dir), CATALOGUE_CONTEXT, fields)))
    lat, lon = F.col("lat").cast("double"), F.col("lon").cast("double")
    located = valid.filter(F.col("id").isNotNull() & is_decimal_literal(F.col("lat")) & is_decimal_literal(F.col("lon")))
    located = located.withColumns({"lat_d": lat, "lon_d": lon}).filter(
        F.col("lat_d").between(-90.0, 90.0) & F.col("lon_d").between(-180.0, 180.0))
    latest = located.groupBy("id").agg(
        F.max(F.struct("extraction_date", "file_name", "line_no", "lat_d", "lon_d")).alias("_l"),
        F.count_distinct("extraction_date").alias("days_located"))
    return latest.select("id", F.col("_l.extraction_date").alias("extraction_date"),
                         F.col("_l.lat_d").alias("lat"), F.col("_l.lon_d").alias("lon"), "days_located")


def district_capacity_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Free docks against reported capacity per (date, district) over silver rows.

    Only silver rows whose winning line reports a capacity (a decimal literal whose
    truncation is positive) count; free_share is free docks over total capacity.
    """
    fields = (*drops.PAYLOAD_FIELDS, "capacidad")
    chk = with_reasons(drops.parse_drops(read_lines(spark, tables_dir), CATALOGUE_CONTEXT, fields))
    silver = silver_of(chk, extra=("capacidad",))
    cap = truncated_long(F.col("capacidad"))
    rows = silver.filter(F.col("barrio").isNotNull()).withColumn("cap", cap).filter(F.col("cap") > 0)
    return (rows.groupBy("extraction_date", "barrio")
            .agg(F.count(F.lit(1)).alias("stations"), F.sum("cap").alias("capacity"),
                 F.sum("slots_libres").alias("free"))
            .withColumn("free_share", F.col("free") / F.col("capacity")))


def drop_file_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drop file: lines by outcome (blank, corrupt, quarantined, valid) and the
    valid share of parsed lines, for a file-level data-quality board. One pass: each
    line is classified once and the counts are partial aggregates per task."""
    lines = read_lines(spark, tables_dir)
    flagged = with_reasons(drops.classify_lines(lines))
    is_object = F.col("_kind") == "object"
    counts = flagged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_kind") == "blank").alias("blank"),
        F.count_if(F.col("_kind") == "corrupt").alias("corrupt"),
        F.count_if(is_object & (F.col("_quarantine_reason") != "")).alias("quarantined"),
        F.count_if(is_object & (F.col("_quarantine_reason") == "")).alias("valid"))
    parsed_lines = F.col("valid") + F.col("quarantined")
    return counts.withColumn("valid_share", F.when(parsed_lines > 0, F.col("valid") / parsed_lines))

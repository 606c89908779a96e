"""Replay of the scheduled runs: the gold snapshot that survives for each run date.

Each scheduled run sees the drop files that arrived before it started, re-dates the
files without a date in their name to its own run date, builds silver (latest valid
line per station-day by file name and line) and gold (mean per district). A same-day
rerun replaces the day's snapshot, and a run with no valid line writes none, so the
surviving snapshot of a date is the one of its last run with a valid line.

Rereading every visible drop for every run costs runs x data. Instead this job
computes all surviving snapshots in one pass over the data:

1. Only the last run with a valid line per run date matters ("effective" runs, k =
   1..m). The schedule is a small fixed table; its m start times become a literal
   array, and each line gets ``vis``, the first effective run that sees its file.
2. Lines: per (station, name date, vis) keep the best line (pre-aggregated per task);
   dated and undated lines share this one aggregation.
   Dated lines:
   then a running max over ``vis`` per key gives the winner from each run on. Only
   the runs where a key's winner changes produce rows (change events).
3. Change events become +/- deltas of (sum, count) per district; a running sum over
   runs gives every run's district totals, expanded only between changes.
4. Undated lines belong to key (station, run date of k) at each run k that sees
   them. Their running max per station is expanded to the runs where they are
   visible (the output of those runs contains them), compared with the dated winner
   of the same key at that run, and applied as a per-run correction.

The work is linear in the lines plus the change events, instead of runs x lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.context import RunContext
from rivulet.functions.dates import name_date
from rivulet.functions.numbers import round_half_even
from rivulet.operators.quality import valid_rows, with_reasons
from rivulet.plans import station
from rivulet.session import table_path
from rivulet.sources import drops

BEST = ("file_name", "line_no", "barrio", "slots_libres")


def effective_runs(runs: list, first_valid: int | None) -> list:
    """Last run of each run date among runs that start after the first valid line."""
    if first_valid is None:
        return []
    latest: dict = {}
    for r in sorted(runs, key=lambda r: (r["started_us"], r["batch_id"])):
        if r["started_us"] >= first_valid:
            latest[r["run_date"]] = r
    return sorted(latest.values(), key=lambda r: (r["started_us"], r["batch_id"]))


def _changes(best: DataFrame, keys: list[str], m: int) -> DataFrame:
    """Running max of ``best`` per key over ``vis``; one row per change, valid until ``until``."""
    w = Window.partitionBy(*keys).orderBy("vis")
    running = best.withColumn("win", F.max("best").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    flagged = running.withColumn("prev", F.lag("win").over(w))
    changed = flagged.filter(F.col("prev").isNull() | (F.col("win") != F.col("prev")))
    w2 = Window.partitionBy(*keys).orderBy("vis")
    return changed.select(*keys, "vis", "win", "prev",
                          F.coalesce(F.lead("vis").over(w2) - 1, F.lit(m)).alias("until"))


def surviving_gold(lines: DataFrame, runs: list) -> DataFrame:
    """(run_date, barrio, disponibilidad_media) of the snapshot kept for each run date."""
    spark = lines.sparkSession
    ctx = RunContext.at(dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc), "replay", dt.date(2000, 1, 1))
    parsed = drops.parse_drops(lines, ctx)
    valid = valid_rows(with_reasons(parsed)).select(
        "id", "barrio", "slots_libres", "file_name", "line_no", F.unix_micros("arrived_at").alias("arrived_us"),
        name_date(F.col("file_name")).alias("name_date"))
    first = valid.agg(F.min("arrived_us")).first()[0]
    eff = effective_runs(runs, first)
    if not eff:
        return spark.createDataFrame([], "run_date date, barrio string, disponibilidad_media double")
    m = len(eff)
    times = F.array(*[F.lit(r["started_us"]) for r in eff])
    dates = F.array(*[F.lit(r["run_date"].isoformat()).cast("date") for r in eff])
    vis = F.size(F.filter(times, lambda t: t < F.col("arrived_us"))) + 1
    seen = valid.withColumn("vis", vis).filter(F.col("vis") <= m)
    best = F.max(F.struct(*[F.col(c) for c in BEST]))

    grouped = seen.groupBy("id", "name_date", "vis").agg(best.alias("best"))
    dated = grouped.filter(F.col("name_date").isNotNull()).withColumnRenamed("name_date", "date")
    dated_changes = _changes(dated, ["id", "date"], m)
    deltas = (dated_changes.select("vis", F.col("win.barrio").alias("barrio"),
                                   F.col("win.slots_libres").alias("s"), F.lit(1).alias("c"))
              .unionByName(dated_changes.filter(F.col("prev").isNotNull()).select(
                  "vis", F.col("prev.barrio").alias("barrio"), (-F.col("prev.slots_libres")).alias("s"),
                  F.lit(-1).alias("c")))
              .filter(F.col("barrio").isNotNull())
              .groupBy("vis", "barrio").agg(F.sum("s").alias("ds"), F.sum("c").alias("dc")))
    wb = Window.partitionBy("barrio").orderBy("vis")
    totals = deltas.select("barrio", "vis", F.sum("ds").over(wb).alias("s"), F.sum("dc").over(wb).alias("c"),
                           F.coalesce(F.lead("vis").over(wb) - 1, F.lit(m)).alias("until"))
    base = totals.select("barrio", F.explode(F.sequence("vis", "until")).alias("k"), "s", "c")

    undated = grouped.filter(F.col("name_date").isNull()).drop("name_date")
    fb = (_changes(undated, ["id"], m)
          .select("id", F.explode(F.sequence("vis", "until")).alias("k"), F.col("win").alias("fb")))
    fb = fb.withColumn("date", F.element_at(dates, F.col("k").cast("int")))
    candidates = dated_changes.select(F.col("id").alias("_id"), F.col("date").alias("_date"),
                                      F.col("vis").alias("_vis"), F.col("win").alias("_dw"))
    matched = fb.join(candidates, F.col("id").eqNullSafe(F.col("_id")) & (F.col("date") == F.col("_date"))
                      & (F.col("_vis") <= F.col("k")), "left")
    dw = matched.groupBy("id", "k", "fb").agg(F.max(F.struct("_vis", "_dw")).alias("_d"))
    dated_w = F.col("_d._dw")
    winner = F.when(dated_w.isNull() | (F.col("fb") > dated_w), F.col("fb")).otherwise(dated_w)
    corr = (dw.select("k", winner.alias("w"), dated_w.alias("d"))
            .select("k", F.explode(F.array(
                F.struct(F.col("w.barrio").alias("barrio"), F.col("w.slots_libres").alias("s"), F.lit(1).alias("c")),
                F.struct(F.col("d.barrio").alias("barrio"), (-F.col("d.slots_libres")).alias("s"),
                         F.when(F.col("d").isNotNull(), F.lit(-1)).otherwise(F.lit(0)).alias("c")))).alias("x"))
            .select("k", "x.*").filter(F.col("barrio").isNotNull() & (F.col("c") != 0))
            .groupBy("k", "barrio").agg(F.sum("s").alias("cs"), F.sum("c").alias("cc")))

    final = base.join(corr, ["k", "barrio"], "full_outer").select(
        "k", "barrio", (F.coalesce("s", F.lit(0)) + F.coalesce("cs", F.lit(0))).alias("s"),
        (F.coalesce("c", F.lit(0)) + F.coalesce("cc", F.lit(0))).alias("c"))
    return (final.filter(F.col("c") > 0)
            .select(F.element_at(dates, F.col("k").cast("int")).alias("run_date"), "barrio",
                    round_half_even(F.col("s").cast("double") / F.col("c").cast("double"))
                    .alias("disponibilidad_media")))


def schedule(spark: SparkSession, tables_dir: str) -> list:
    """The run schedule (a small fixed table) as dictionaries."""
    rows = (spark.read.parquet(table_path(tables_dir, "ingest_runs"))
            .select("batch_id", F.unix_micros("started_at").alias("started_us"), "run_date").collect())
    return [{"batch_id": r["batch_id"], "started_us": r["started_us"], "run_date": r["run_date"]} for r in rows]


def station_run_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold snapshot kept for each run date after replaying the scheduled runs."""
    return surviving_gold(station.read_lines(spark, tables_dir), schedule(spark, tables_dir))


def replay_runs(spark: SparkSession, lines: DataFrame, runs: list, paths) -> DataFrame:
    """Run the batch job once per scheduled run, in start order, keeping every layer.

    Each run sees the lines of files that arrived before it started. Finished batch
    ids are recorded in ``<bronze>/../_replay_done`` after each run, so an interrupted
    replay restarts at the first unfinished run. Returns the metrics of every run.
    """
    from rivulet.plans.batch import run_batch

    done_path = paths.bronze.rstrip("/").rsplit("/", 1)[0] + "/_replay_done"
    marks = spark._jvm.org.apache.hadoop.fs.Path(done_path)
    done = set()
    if marks.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marks):
        done = {r["batch_id"] for r in spark.read.parquet(done_path).select("batch_id").collect()}
    metrics = []
    for r in sorted(runs, key=lambda r: (r["started_us"], r["batch_id"])):
        if r["batch_id"] in done:
            continue
        started = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=r["started_us"])
        ctx = RunContext(started, r["batch_id"], r["run_date"])
        visible = lines.filter(F.unix_micros("arrived_at") <= F.lit(r["started_us"]))
        metrics.append(run_batch(spark, visible, paths, ctx).first())
        spark.createDataFrame([(r["batch_id"],)], "batch_id string").write.mode("append").parquet(done_path)
    schema = ("id_batch string, total_leidos long, total_validos long, total_invalidos long, "
              "duplicates long, corrupt long")
    return spark.createDataFrame(metrics, schema)

"""Load-test and rule-test inputs derived from the delivered data.

``drop_synthesize`` sizes a synthetic drop to the delivered line count and draws its
districts from the most frequent real ones; ``fault_inject`` dirties the clean silver
rows. Both use hash draws, so reruns give identical rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.context import CATALOGUE_CONTEXT
from rivulet.operators import synth
from rivulet.plans import station
from rivulet.session import work_folder
from rivulet.sources import drops

SEED = 42
TOP_DISTRICTS = 20


def top_districts(parsed: DataFrame, k: int = TOP_DISTRICTS) -> list[str]:
    """The ``k`` most frequent non-null districts, ties by text (k values reach the driver)."""
    counts = parsed.filter(F.col("barrio").isNotNull()).groupBy("barrio").count()
    return [r["barrio"] for r in counts.orderBy(F.desc("count"), F.asc("barrio")).limit(k).collect()]


def write_drop(spark: SparkSession, rows: DataFrame, folder: str, date: dt.date) -> str:
    """Write rows as a JSON Lines drop whose files are named ``estaciones_YYYYMMDD_<k>.json``."""
    rows_json = synth.as_json_line(rows)
    rows_json.write.mode("errorifexists").text(folder)
    jvm = spark._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    for k, status in enumerate(sorted(fs.listStatus(root), key=lambda s: s.getPath().getName())):
        name = status.getPath().getName()
        if name.startswith("part-"):
            fs.rename(status.getPath(), jvm.org.apache.hadoop.fs.Path(folder, f"estaciones_{date:%Y%m%d}_{k:05d}.json"))
    return folder


def drop_synthesize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A dirty drop as large as the delivered folder, written as JSON Lines and read back."""
    lines = station.read_lines(spark, tables_dir)
    n = spark.read.parquet(f"{tables_dir.rstrip('/')}/drop_lines.parquet").count()
    districts = top_districts(station.parsed(lines))
    rows = synth.synthesize(spark, n, districts, SEED)
    folder = write_drop(spark, rows, work_folder(spark, "synth-drop"), CATALOGUE_CONTEXT.run_date)
    back = drops.parse_lines(drops.read_drop_folder(spark, folder), drops.PAYLOAD_FIELDS, ("file_name",))
    return back.select(*drops.PAYLOAD_FIELDS)


def fault_inject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows with the generator's faults injected per (id, extraction_date)."""
    silver = station.silver_frame(spark, tables_dir).select("id", "extraction_date", "barrio", "estado", "slots_libres")
    return synth.inject_faults(silver, ("id", "extraction_date"), SEED)

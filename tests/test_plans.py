"""Plan properties of the query catalogue: no Python UDFs, no cartesian products,
filters pushed to the scan, and the run replay and synthetic data checked whole."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from rivulet.operators import embeds
from rivulet.plans import replay, site, station, station_sql, synth
from rivulet.sources import drops
from tests.oracle import assert_same

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")
STATION = ["drop_parse", "observation_reasons", "valid_observations", "district_daily_availability",
           "station_latest_state", "station_status_changes", "duplicate_observation_keys",
           "quarantine_reason_daily", "late_drop_files", "layer_reconciliation", "drop_field_inventory",
           "drop_file_quality", "station_locations", "district_capacity_usage"]
SITE = ["note_tags", "note_links", "note_outline", "link_targets_shortest", "broken_links", "backlinks",
        "graph_edges", "node_degree", "folder_hierarchy", "breadcrumbs", "tag_rollup", "top_notes_per_tag",
        "url_catalog", "explorer_order", "search_postings", "title_search_hits", "tag_search_hits",
        "search_hits", "search_snippets", "embed_resolve", "changed_tags", "corpus_change_apply"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", STATION)
def test_station_plans(spark, sf_small, name):
    plan = plan_text(getattr(station, name)(spark, sf_small))
    assert not any(op in plan for op in FORBIDDEN), plan


@pytest.mark.parametrize("name", SITE)
def test_site_plans(spark, sf_small, name):
    plan = plan_text(getattr(site, name)(spark, sf_small))
    assert not any(op in plan for op in FORBIDDEN), plan


def test_field_names_are_gathered_without_sorting_the_lines(spark, sf_small):
    scan = plan_text(drops.first_places(station.read_lines(spark, sf_small))).rpartition("Exchange")[2]
    assert "HashAggregate" in scan and "Sort" not in scan, scan


def test_repeated_station_days_are_counted_without_copies_of_the_lines(spark, sf_small):
    plan = plan_text(station.duplicate_observation_keys(spark, sf_small))
    assert "Expand" not in plan, plan


def test_anchors_take_each_body_once(spark):
    text = "# A\n## B\n### C ^c1\n## D\n# A\nx ^c1\n##### E\n### F"  # made up for the test
    bodies = spark.createDataFrame([("n", text)], "simple_slug string, body string")
    places = embeds.anchor_places(embeds.body_marks(bodies))
    assert plan_text(places).count("Generate posexplode") == 1, plan_text(places)
    assert {(r["_key"], r["start"], r["end"]) for r in places.collect()} == {
        ("a", 0, 4), ("b", 1, 3), ("c-c1", 2, 3), ("d", 3, 4), ("e", 6, 7), ("f", 7, None), ("^c1", 2, None)}


def test_embedded_texts_stay_out_of_the_join_with_their_embeds(spark):
    filled = spark.createDataFrame([("a", 1, "n", None, "document", "text")],  # made up for the test
                                   "path string, pos int, target_slug string, anchor string, kind string, content string")
    marks = spark.createDataFrame([], "simple_slug string, target string, anchor string, target_slug string")
    whole = embeds.expand_nested(filled, marks)
    steps = [line for line in plan_text(whole).splitlines() if "Scan" not in line]
    assert not any(re.search(r"(?<!AS )content#", line) for line in steps), steps
    assert [r["content"] for r in whole.collect()] == ["text"]


def test_scan_prunes_and_pushes(spark, sf_small):
    plan = plan_text(station.drop_parse(spark, sf_small))
    assert "PushedFilters: [IsNotNull(file_name), StringEndsWith(file_name,.json)]" in plan
    assert "ReadSchema: struct<file_name:string,line:string>" in plan


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_run_replay_matches_brute_force(spark, folder):
    import os
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(replay.station_run_replay(spark, tables), tables, station_sql.STATION_RUN_REPLAY)


def within(observed: int, n: int, p: float) -> bool:
    return abs(observed / n - p) <= 4 * math.sqrt(p * (1 - p) / n)


def test_synthetic_drop_rates(spark, sf_mid):
    df = synth.drop_synthesize(spark, sf_mid).cache()
    n = df.count()
    assert n == spark.read.parquet(f"{sf_mid}/drop_lines.parquet").count()
    assert df.select("id").distinct().count() == n
    counts = df.agg(F.count_if(F.col("estado") == "invalido").alias("bad"),
                    F.count_if(F.col("slots_libres") == "NaN").alias("nan"),
                    F.count_if(F.col("slots_libres").startswith("-")).alias("neg"),
                    F.count_distinct("barrio").alias("districts")).first()
    assert within(counts["bad"], n, 0.10)
    assert within(counts["nan"], n, 0.05)
    assert within(counts["neg"], n, 0.95 * 0.05)
    assert counts["districts"] == 20
    again = synth.drop_synthesize(spark, sf_mid)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, df.collect()))


def test_fault_injection_is_flagged_exactly(spark, sf_mid):
    from rivulet.operators.quality import with_reasons
    clean = station.silver_frame(spark, sf_mid).select("id", "extraction_date", "barrio", "estado",
                                                       F.col("slots_libres").cast("string").alias("slots_libres"))
    dirty = synth.fault_inject(spark, sf_mid)
    joined = dirty.alias("d").join(clean.alias("c"), F.col("d.id").eqNullSafe(F.col("c.id"))
                                   & (F.col("d.extraction_date") == F.col("c.extraction_date")))
    changed = ~(F.col("d.estado").eqNullSafe(F.col("c.estado")) & F.col("d.slots_libres").eqNullSafe(F.col("c.slots_libres")))
    checked = with_reasons(joined.select("d.*", changed.alias("changed")))
    mismatch = checked.filter((F.col("_quarantine_reason") != "") != F.col("changed")).count()
    assert mismatch == 0
    n = clean.count()
    bad = dirty.filter(F.col("estado") == "invalido").count()
    assert within(bad, n, 0.10)


def test_drop_folder_reader_round_trip(spark, tmp_path):
    folder = tmp_path / "drops"
    folder.mkdir()
    # Made-up drop files; the .tmp file must be skipped.
    (folder / "estaciones_20250101.json").write_text('{"id":"1"}\nnot json\n{"id":"2"}\n', encoding="utf-8")
    (folder / "estaciones_20250102.json.tmp").write_text('{"id":"9"}\n', encoding="utf-8")
    lines = drops.read_drop_folder(spark, str(folder)).orderBy("line_no").collect()
    assert [(r["file_name"], r["line"]) for r in lines] == [
        ("estaciones_20250101.json", '{"id":"1"}'), ("estaciones_20250101.json", "not json"),
        ("estaciones_20250101.json", '{"id":"2"}')]
    assert [r["line_no"] for r in lines] == [1, 2, 3]

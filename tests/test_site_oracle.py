"""Corpus queries with exact text rules against their reference SQL."""

from __future__ import annotations

import os

import pytest

from rivulet.plans import site, site_sql
from tests.oracle import assert_same

CASES = {
    "file_slugs": site_sql.FILE_SLUGS,
    "corpus_files": site_sql.CORPUS_FILES,
    "published_notes": site_sql.PUBLISHED_NOTES,
    "corpus_change_apply": site_sql.CORPUS_CHANGE_APPLY,
    "changed_folders": site_sql.CHANGED_FOLDERS,
    "note_links": site_sql.NOTE_LINKS,
    "note_outline": site_sql.NOTE_OUTLINE,
    "note_dates": site_sql.NOTE_DATES,
    "note_tags": site_sql.NOTE_TAGS,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(getattr(site, name)(spark, tables), tables, CASES[name])


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_approximate_station_count(spark, folder):
    from pyspark.sql import functions as F
    from rivulet.plans import station
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    approx = {r["barrio"]: r["stations_approx"] for r in station.district_station_count_approx(spark, tables).collect()}
    valid = station.valid_observations(spark, tables).filter(F.col("barrio").isNotNull())
    exact = {r["barrio"]: r["n"] for r in valid.groupBy("barrio").agg(F.count_distinct("id").alias("n")).collect()}
    assert set(approx) == set(exact)
    for barrio, n in exact.items():
        if n < 100:
            assert approx[barrio] == n
        else:
            assert abs(approx[barrio] - n) <= 0.05 * n

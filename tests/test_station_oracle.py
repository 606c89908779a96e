"""Station queries against their reference SQL, on regular and odd tables."""

from __future__ import annotations

import os

import pytest

from rivulet.plans import station, station_sql
from tests.oracle import assert_same

CASES = {
    "drop_parse": station_sql.DROP_PARSE,
    "corrupt_lines": station_sql.CORRUPT_LINES,
    "extraction_dates": station_sql.EXTRACTION_DATES,
    "observation_reasons": station_sql.OBSERVATION_REASONS,
    "valid_observations": station_sql.VALID_OBSERVATIONS,
    "quarantine_rows": station_sql.QUARANTINE_ROWS,
    "silver_build": station_sql.SILVER_BUILD,
    "gold_district_mean": station_sql.GOLD_DISTRICT_MEAN,
    "status_counts": station_sql.STATUS_COUNTS,
    "report_context": station_sql.REPORT_CONTEXT,
    "district_daily_availability": station_sql.DISTRICT_DAILY_AVAILABILITY,
    "station_day_coverage": station_sql.STATION_DAY_COVERAGE,
    "district_status_share": station_sql.DISTRICT_STATUS_SHARE,
    "station_latest_state": station_sql.STATION_LATEST_STATE,
    "station_status_changes": station_sql.STATION_STATUS_CHANGES,
    "duplicate_observation_keys": station_sql.DUPLICATE_OBSERVATION_KEYS,
    "quarantine_reason_daily": station_sql.QUARANTINE_REASON_DAILY,
    "late_drop_files": station_sql.LATE_DROP_FILES,
    "layer_reconciliation": station_sql.LAYER_RECONCILIATION,
    "drop_field_inventory": station_sql.DROP_FIELD_INVENTORY,
    "bronze_typed_read": station_sql.BRONZE_TYPED_READ,
    "bronze_upsert": station_sql.BRONZE_UPSERT,
    "drop_schema_union": station_sql.DROP_SCHEMA_UNION,
    "station_locations": station_sql.STATION_LOCATIONS,
    "district_capacity_usage": station_sql.DISTRICT_CAPACITY_USAGE,
    "drop_file_quality": station_sql.DROP_FILE_QUALITY,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, name, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(getattr(station, name)(spark, tables), tables, CASES[name])

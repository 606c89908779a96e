"""Reference SQL (DuckDB dialect) for the station queries, used to test them.

Each constant states what one query of ``rivulet.plans.station`` returns, over the
tables registered as views under their own names (``drop_lines``, ``bronze_prior``).
The run context is the catalogue's: 2025-12-22 04:00:00 UTC, batch
'batch_20251222040000_00000000', run date 2025-12-22.
"""

# Shared steps: the drop folder, parsed objects with lineage, rule outcomes, silver.
DROP_STEPS = r"""
WITH folder AS (
  SELECT file_name, line_no, line, timezone('UTC', arrived_at) AS arrived_at
  FROM drop_lines WHERE suffix(file_name, '.json')
),
objects AS (
  SELECT * FROM folder
  WHERE regexp_matches(line, '^\s*\{') AND coalesce(CASE WHEN json_valid(line) THEN json_type(line) END = 'OBJECT', false)
),
parsed AS (
  SELECT file_name, line_no, arrived_at,
         json_extract_string(line, '$.id') AS id,
         json_extract_string(line, '$.barrio') AS barrio,
         json_extract_string(line, '$.estado') AS estado,
         json_extract_string(line, '$.slots_libres') AS slots_libres,
         TIMESTAMP '2025-12-22 04:00:00' AS _ingest_ts,
         file_name AS _source_file,
         'batch_20251222040000_00000000' AS _batch_id,
         coalesce(try_strptime(regexp_extract(file_name, 'estaciones_(\d{8})', 1), '%Y%m%d')::DATE,
                  DATE '2025-12-22') AS extraction_date
  FROM objects
),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(coalesce(slots_libres, ''), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
         THEN CASE WHEN regexp_matches(slots_libres, '[eE]')
                   THEN TRY_CAST(trunc(TRY_CAST(slots_libres AS DECIMAL(38,18))) AS BIGINT)
                   ELSE TRY_CAST(regexp_extract(slots_libres, '^([+-]?[0-9]+)', 1) AS BIGINT) END
    END AS slots_value
  FROM parsed
),
checked AS (
  SELECT *,
    concat_ws(';',
      CASE WHEN NOT coalesce(estado IN ('libre', 'ocupado'), false) THEN 'estado_invalido' END,
      CASE WHEN slots_value IS NULL THEN 'slots_no_numerico' END,
      CASE WHEN slots_value IS NOT NULL AND starts_with(slots_libres, '-')
                AND regexp_matches(regexp_extract(slots_libres, '^[+-]?([0-9.]+)', 1), '[1-9]')
           THEN 'slots_negativo' END) AS _quarantine_reason
  FROM typed
),
valid AS (
  SELECT id, barrio, estado, slots_value AS slots_libres, _ingest_ts, _source_file, _batch_id,
         extraction_date, file_name, line_no
  FROM checked WHERE _quarantine_reason = ''
),
silver AS (
  SELECT id, extraction_date, barrio, estado, slots_libres, _ingest_ts, _source_file, _batch_id
  FROM valid
  QUALIFY row_number() OVER (PARTITION BY id, extraction_date
                             ORDER BY file_name DESC, line_no DESC) = 1
)
"""

DROP_PARSE = DROP_STEPS + """
SELECT id, barrio, estado, slots_libres, _ingest_ts, _source_file, _batch_id, extraction_date
FROM parsed
"""

CORRUPT_LINES = DROP_STEPS + r"""
SELECT file_name, line_no, line FROM folder
WHERE NOT regexp_full_match(line, '\s*')
  AND NOT (regexp_matches(line, '^\s*\{') AND coalesce(CASE WHEN json_valid(line) THEN json_type(line) END = 'OBJECT', false))
"""

EXTRACTION_DATES = DROP_STEPS + r"""
SELECT DISTINCT file_name,
  coalesce(try_strptime(regexp_extract(file_name, 'estaciones_(\d{8})', 1), '%Y%m%d')::DATE,
           DATE '2025-12-22') AS extraction_date
FROM folder
"""

OBSERVATION_REASONS = DROP_STEPS + """
SELECT file_name, line_no, _quarantine_reason, slots_value FROM checked
"""

VALID_OBSERVATIONS = DROP_STEPS + """
SELECT id, barrio, estado, slots_libres, _source_file, extraction_date FROM valid
"""

QUARANTINE_ROWS = DROP_STEPS + """
SELECT id, barrio, estado, slots_libres, _ingest_ts, _source_file, _batch_id, extraction_date,
       DATE '2025-12-22' AS ingest_date, _quarantine_reason
FROM checked WHERE _quarantine_reason <> ''
"""

SILVER_BUILD = DROP_STEPS + """
SELECT * FROM silver
"""

GOLD_DISTRICT_MEAN = DROP_STEPS + """
SELECT barrio, round_even(sum(slots_libres)::DOUBLE / count(slots_libres) * 100, 0) / 100
       AS disponibilidad_media
FROM silver WHERE barrio IS NOT NULL GROUP BY barrio
"""

STATUS_COUNTS = DROP_STEPS + """
SELECT estado, count(*) AS count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, estado) AS INTEGER) AS rank
FROM silver GROUP BY estado
"""

REPORT_CONTEXT = DROP_STEPS + """
SELECT 'batch_20251222040000_00000000' AS id_batch,
       string_agg(DISTINCT _source_file, ', ' ORDER BY _source_file) AS fuentes,
       strftime(min(extraction_date), '%Y-%m-%d') AS periodo_inicio,
       strftime(max(extraction_date), '%Y-%m-%d') AS periodo_fin
FROM silver HAVING count(*) > 0
"""

DISTRICT_DAILY_AVAILABILITY = DROP_STEPS + """
SELECT extraction_date, barrio, count(*) AS stations,
       round_even(sum(slots_libres)::DOUBLE / count(slots_libres) * 100, 0) / 100 AS disponibilidad_media
FROM silver WHERE barrio IS NOT NULL GROUP BY extraction_date, barrio
"""

STATION_DAY_COVERAGE = DROP_STEPS + """
SELECT extraction_date, count(DISTINCT id) AS stations, count(DISTINCT barrio) AS districts,
       count(*) AS rows
FROM silver GROUP BY extraction_date
"""

DISTRICT_STATUS_SHARE = DROP_STEPS + """
SELECT barrio, count(*) FILTER (WHERE estado = 'libre') AS libre,
       count(*) FILTER (WHERE estado = 'ocupado') AS ocupado,
       (count(*) FILTER (WHERE estado = 'ocupado'))::DOUBLE / count(*) AS ocupado_share
FROM silver WHERE barrio IS NOT NULL GROUP BY barrio
"""

STATION_LATEST_STATE = DROP_STEPS + """
SELECT id, extraction_date, barrio, estado, slots_libres,
       count(*) OVER (PARTITION BY id) AS days_reported
FROM silver WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY extraction_date DESC) = 1
"""

STATION_STATUS_CHANGES = DROP_STEPS + """
SELECT id, extraction_date, estado, previous_date, previous_estado FROM (
  SELECT id, extraction_date, estado,
         lag(extraction_date) OVER (PARTITION BY id ORDER BY extraction_date) AS previous_date,
         lag(estado) OVER (PARTITION BY id ORDER BY extraction_date) AS previous_estado
  FROM silver WHERE id IS NOT NULL)
WHERE previous_date IS NOT NULL AND estado IS DISTINCT FROM previous_estado
"""

DUPLICATE_OBSERVATION_KEYS = DROP_STEPS + """
SELECT id, extraction_date, count(*) AS lines, count(DISTINCT _source_file) AS files,
       count(DISTINCT (coalesce(barrio, chr(0)), coalesce(estado, chr(0)), coalesce(slots_libres::VARCHAR, chr(0))))
         AS distinct_values
FROM valid GROUP BY id, extraction_date HAVING count(*) > 1
"""

QUARANTINE_REASON_DAILY = DROP_STEPS + """
SELECT extraction_date, reason, lines, share FROM (
  SELECT extraction_date, r.reason,
         count(*) FILTER (WHERE list_contains(string_split(_quarantine_reason, ';'), r.reason)) AS lines,
         (count(*) FILTER (WHERE list_contains(string_split(_quarantine_reason, ';'), r.reason)))::DOUBLE
           / count(*) AS share
  FROM checked,
       (VALUES ('estado_invalido'), ('slots_no_numerico'), ('slots_negativo')) AS r(reason)
  GROUP BY extraction_date, r.reason)
WHERE lines > 0
"""

LATE_DROP_FILES = DROP_STEPS + r"""
SELECT file_name, extraction_date, arrived_at, lag_days, lines FROM (
  SELECT file_name,
         try_strptime(regexp_extract(file_name, 'estaciones_(\d{8})', 1), '%Y%m%d')::DATE AS extraction_date,
         min(arrived_at) AS arrived_at, count(*) AS lines
  FROM folder GROUP BY file_name) f,
  LATERAL (SELECT CAST(date_diff('day', extraction_date, arrived_at::DATE) AS INTEGER) AS lag_days)
WHERE extraction_date IS NOT NULL AND lag_days > 1
"""

LAYER_RECONCILIATION = DROP_STEPS + """
SELECT c.extraction_date, c.parsed, c.parsed - c.quarantined AS valid, coalesce(s.silver, 0) AS silver,
       c.parsed - c.quarantined - coalesce(s.silver, 0) AS duplicates, c.quarantined
FROM (SELECT extraction_date, count(*) AS parsed,
             count(*) FILTER (WHERE _quarantine_reason <> '') AS quarantined
      FROM checked GROUP BY extraction_date) c
LEFT JOIN (SELECT extraction_date, count(*) AS silver FROM silver GROUP BY extraction_date) s
  USING (extraction_date)
"""

DROP_FIELD_INVENTORY = DROP_STEPS + """
SELECT file_name, field, count(*) AS objects, count(*)::DOUBLE / any_value(n) AS share FROM (
  SELECT o.file_name, unnest(list_distinct(json_keys(o.line))) AS field, n.n
  FROM objects o JOIN (SELECT file_name, count(*) AS n FROM objects GROUP BY file_name) n
  USING (file_name))
GROUP BY file_name, field
"""

BRONZE_TYPED_READ = r"""
SELECT id, barrio, estado, slots_libres,
       timezone('UTC', try_strptime(_ingest_ts, ['%Y-%m-%d %H:%M:%S.%f%z', '%Y-%m-%d %H:%M:%S%z'])) AS _ingest_ts,
       _source_file, _batch_id,
       try_strptime(extraction_date, '%Y-%m-%d')::DATE AS extraction_date,
       try_strptime(ingest_date, '%Y-%m-%d')::DATE AS ingest_date
FROM bronze_prior
"""

BRONZE_UPSERT = DROP_STEPS + r""",
batch AS (
  SELECT id, barrio, estado, slots_libres, '2025-12-22 04:00:00' AS _ingest_ts, _source_file,
         _batch_id, strftime(extraction_date, '%Y-%m-%d') AS extraction_date,
         '2025-12-22' AS ingest_date,
         _ingest_ts AS ts, extraction_date AS d, file_name AS f, line_no AS l
  FROM parsed
),
prior AS (
  SELECT *, timezone('UTC', try_strptime(_ingest_ts, ['%Y-%m-%d %H:%M:%S.%f%z', '%Y-%m-%d %H:%M:%S%z'])) AS ts,
         try_strptime(extraction_date, '%Y-%m-%d')::DATE AS d, NULL::VARCHAR AS f, NULL::BIGINT AS l
  FROM bronze_prior
)
SELECT id, barrio, estado, slots_libres, _ingest_ts, _source_file, _batch_id, extraction_date, ingest_date
FROM (SELECT * FROM batch UNION ALL BY NAME SELECT * FROM prior)
QUALIFY row_number() OVER (PARTITION BY id, d ORDER BY ts DESC NULLS LAST, _batch_id DESC,
                           f DESC NULLS LAST, l DESC NULLS LAST, _ingest_ts DESC, _source_file DESC) = 1
"""

# Brute-force replay: every run sees the files that arrived before it started and
# re-dates undated files to its run date; the last run of a date with a valid line wins.
STATION_RUN_REPLAY = DROP_STEPS.replace(
    "coalesce(try_strptime(regexp_extract(file_name, 'estaciones_(\\d{8})', 1), '%Y%m%d')::DATE,\n"
    "                  DATE '2025-12-22') AS extraction_date",
    "try_strptime(regexp_extract(file_name, 'estaciones_(\\d{8})', 1), '%Y%m%d')::DATE AS extraction_date") + r"""
, per_run AS (
  SELECT r.batch_id, r.started_at, r.run_date, v.id, coalesce(v.extraction_date, r.run_date) AS d,
         v.barrio, v.slots_libres, v.file_name, v.line_no
  FROM valid v
  JOIN (SELECT batch_id, timezone('UTC', started_at) AS started_at, run_date FROM ingest_runs) r
    ON (SELECT min(arrived_at) FROM folder f WHERE f.file_name = v.file_name) <= r.started_at
),
run_silver AS (
  SELECT * FROM per_run
  QUALIFY row_number() OVER (PARTITION BY batch_id, id, d ORDER BY file_name DESC, line_no DESC) = 1
),
kept AS (
  SELECT batch_id, run_date FROM (SELECT DISTINCT batch_id, started_at, run_date FROM per_run)
  QUALIFY row_number() OVER (PARTITION BY run_date ORDER BY started_at DESC, batch_id DESC) = 1
)
SELECT k.run_date, s.barrio,
       round_even(sum(s.slots_libres)::DOUBLE / count(s.slots_libres) * 100, 0) / 100 AS disponibilidad_media
FROM run_silver s JOIN kept k USING (batch_id)
WHERE s.barrio IS NOT NULL
GROUP BY k.run_date, s.barrio
"""

STATION_LOCATIONS = DROP_STEPS.replace(
    "json_extract_string(line, '$.slots_libres') AS slots_libres,",
    "json_extract_string(line, '$.slots_libres') AS slots_libres, json_extract_string(line, '$.lat') AS lat, "
    "json_extract_string(line, '$.lon') AS lon,").replace(
    "SELECT id, barrio, estado, slots_value AS slots_libres, _ingest_ts, _source_file, _batch_id,\n"
    "         extraction_date, file_name, line_no",
    "SELECT id, barrio, estado, slots_value AS slots_libres, _ingest_ts, _source_file, _batch_id,\n"
    "         extraction_date, file_name, line_no, lat, lon") + r"""
, located AS (
  SELECT id, extraction_date, file_name, line_no, lat::DOUBLE AS lat, lon::DOUBLE AS lon FROM valid
  WHERE id IS NOT NULL
    AND regexp_full_match(coalesce(lat, ''), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
    AND regexp_full_match(coalesce(lon, ''), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
    AND lat::DOUBLE BETWEEN -90 AND 90 AND lon::DOUBLE BETWEEN -180 AND 180
)
SELECT id, extraction_date, lat, lon, count(DISTINCT extraction_date) OVER (PARTITION BY id) AS days_located
FROM located
QUALIFY row_number() OVER (PARTITION BY id ORDER BY extraction_date DESC, file_name DESC, line_no DESC) = 1
"""

DISTRICT_CAPACITY_USAGE = DROP_STEPS.replace(
    "json_extract_string(line, '$.slots_libres') AS slots_libres,",
    "json_extract_string(line, '$.slots_libres') AS slots_libres, "
    "json_extract_string(line, '$.capacidad') AS capacidad,").replace(
    "SELECT id, barrio, estado, slots_value AS slots_libres, _ingest_ts, _source_file, _batch_id,\n"
    "         extraction_date, file_name, line_no",
    "SELECT id, barrio, estado, slots_value AS slots_libres, _ingest_ts, _source_file, _batch_id,\n"
    "         extraction_date, file_name, line_no, capacidad") + r"""
, winners AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY id, extraction_date ORDER BY file_name DESC, line_no DESC) = 1
), capped AS (
  SELECT extraction_date, barrio, slots_libres,
    CASE WHEN regexp_full_match(coalesce(capacidad, ''), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
         THEN CASE WHEN regexp_matches(capacidad, '[eE]')
                   THEN TRY_CAST(trunc(TRY_CAST(capacidad AS DECIMAL(38,18))) AS BIGINT)
                   ELSE TRY_CAST(regexp_extract(capacidad, '^([+-]?[0-9]+)', 1) AS BIGINT) END END AS cap
  FROM winners WHERE barrio IS NOT NULL
)
SELECT extraction_date, barrio, count(*) AS stations, sum(cap)::BIGINT AS capacity,
       sum(slots_libres)::BIGINT AS free, sum(slots_libres)::DOUBLE / sum(cap) AS free_share
FROM capped WHERE cap > 0 GROUP BY extraction_date, barrio
"""

DROP_SCHEMA_UNION = DROP_STEPS + r"""
SELECT file_name, line_no,
       json_extract_string(line, '$.id') AS id, json_extract_string(line, '$.barrio') AS barrio,
       json_extract_string(line, '$.estado') AS estado, json_extract_string(line, '$.slots_libres') AS slots_libres,
       json_extract_string(line, '$.capacidad') AS capacidad, json_extract_string(line, '$.lat') AS lat,
       json_extract_string(line, '$.lon') AS lon, json_extract_string(line, '$.notas') AS notas,
       json_extract_string(line, '$._source_file') AS _source_file
FROM objects
"""

DROP_FILE_QUALITY = DROP_STEPS + r"""
, outcome AS (
  SELECT f.file_name,
    CASE WHEN regexp_full_match(f.line, '\s*') THEN 'blank'
         WHEN c.file_name IS NULL THEN 'corrupt'
         WHEN c._quarantine_reason <> '' THEN 'quarantined' ELSE 'valid' END AS kind
  FROM folder f LEFT JOIN checked c ON f.file_name = c.file_name AND f.line_no = c.line_no
)
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE kind = 'blank') AS blank,
       count(*) FILTER (WHERE kind = 'corrupt') AS corrupt,
       count(*) FILTER (WHERE kind = 'quarantined') AS quarantined,
       count(*) FILTER (WHERE kind = 'valid') AS valid,
       CASE WHEN count(*) FILTER (WHERE kind IN ('valid', 'quarantined')) > 0
            THEN (count(*) FILTER (WHERE kind = 'valid'))::DOUBLE
                 / count(*) FILTER (WHERE kind IN ('valid', 'quarantined')) END AS valid_share
FROM outcome GROUP BY file_name
"""

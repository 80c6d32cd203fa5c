"""Reference SQL (DuckDB dialect) for CSV parsing and the history loads.

Delivered lines are split on commas (the trip files carry no quoted
fields), so these statements restate the positional and by-header
bindings of ``hackney.sources.csv_lines`` independently.
"""

from __future__ import annotations

from hackney import schemas

_LINES = "(SELECT DISTINCT file_name, line_number, line FROM trip_csv_lines)"


def _typed(service: str, extra: str = "") -> str:
    cols = []
    for i, name in enumerate(schemas.CSV_COLUMNS[service], start=1):
        v = f"nullif(f[{i}], '')"
        t = schemas.csv_typed_sql_type(service, name)
        if t == "timestamp":
            v = f"strptime({v}, '%Y-%m-%d %H:%M:%S')"
        elif t == "bigint":
            v = f"CAST(CAST({v} AS DECIMAL(38,9)) AS BIGINT)"
        elif t != "string":
            v = f"CAST({v} AS DECIMAL(38,9))"
        cols.append(f"{v} AS {name}")
    return f"""SELECT {extra}{', '.join(cols)}
FROM (SELECT file_name, line_number, string_split(line, ',') AS f FROM {_LINES} l
      WHERE file_name LIKE '{service}_tripdata_%' AND line_number > 1) s"""


PARSE_TRIP_CSV_TYPED_SQL = _typed("green")


def _history(service: str) -> str:
    pick, drop = schemas.TIME_COLUMNS[service]
    ts = "coalesce(strftime({c}, '%Y-%m-%d %H:%M:%S') || '+00', '')"
    fp = (f"unhex(md5(coalesce(VendorID, '') || {ts.format(c=pick)} || {ts.format(c=drop)}"
          f" || coalesce(PULocationID, '') || coalesce(DOLocationID, '')))")
    typed = _typed(service, "regexp_replace(file_name, '\\.gz$', '') AS filename, ")
    cols = ", ".join(schemas.CSV_COLUMNS[service])
    return f"""WITH t AS ({typed}),
s AS (SELECT {fp} AS unique_row_id, filename, {cols}, CAST({pick} AS DATE) AS pickup_date FROM t)
SELECT unique_row_id, filename, {cols}, pickup_date FROM (
  SELECT *, min(filename) OVER (PARTITION BY unique_row_id) AS first_file FROM s) r
WHERE filename = first_file"""


INGEST_GREEN_CSV_MONTHS_SQL = _history("green")
INGEST_YELLOW_CSV_MONTHS_SQL = _history("yellow")

HISTORY_ROWS_BY_SOURCE_FILE_SQL = f"""
SELECT 'green' AS service, count(*) FILTER (WHERE filename LIKE '%tripdata_2020%') AS rows
FROM ({INGEST_GREEN_CSV_MONTHS_SQL}) g
UNION ALL
SELECT 'yellow', count(*) FILTER (WHERE filename LIKE '%tripdata_2020%')
FROM ({INGEST_YELLOW_CSV_MONTHS_SQL}) y"""


def _late(history: str, pick: str) -> str:
    start = "strptime(regexp_extract(filename, '_tripdata_([0-9]{4}-[0-9]{2})', 1) || '-01', '%Y-%m-%d')"
    return f"""SELECT filename, count(*) AS rows,
  count(*) FILTER (WHERE {pick} < {start}) AS earlier,
  count(*) FILTER (WHERE {pick} >= {start} + INTERVAL 1 MONTH) AS later
FROM ({history}) h GROUP BY filename"""


LATE_ROWS_BY_FILE_SQL = (_late(INGEST_GREEN_CSV_MONTHS_SQL, "lpep_pickup_datetime")
                         + "\nUNION ALL\n"
                         + _late(INGEST_YELLOW_CSV_MONTHS_SQL, "tpep_pickup_datetime"))

HISTORY_LOAD_AUDIT_SQL = f"""
WITH d AS (
  SELECT regexp_extract(file_name, '^([a-z]+)_tripdata_', 1) AS service,
         regexp_replace(file_name, '\\.gz$', '') AS filename, count(*) AS delivered_rows
  FROM {_LINES} l WHERE line_number > 1 GROUP BY 1, 2),
i AS (
  SELECT 'green' AS service, filename, count(*) AS inserted_rows
  FROM ({INGEST_GREEN_CSV_MONTHS_SQL}) g GROUP BY 1, 2
  UNION ALL
  SELECT 'yellow', filename, count(*) FROM ({INGEST_YELLOW_CSV_MONTHS_SQL}) y GROUP BY 1, 2)
SELECT d.service, d.filename, d.delivered_rows, coalesce(i.inserted_rows, 0) AS inserted_rows,
       d.delivered_rows - coalesce(i.inserted_rows, 0) AS skipped_rows
FROM d LEFT JOIN i USING (service, filename)"""


def _by_header(name: str, sql_type: str) -> str:
    v = f"nullif(l.f[list_position(h.names, '{name}')], '')"
    if sql_type == "timestamp":
        v = f"strptime({v}, '%Y-%m-%d %H:%M:%S')"
    elif sql_type == "bigint":
        v = f"CAST(CAST({v} AS DECIMAL(38,9)) AS BIGINT)"
    return f"{v} AS {name}"


_FHV_LINES = """(SELECT DISTINCT file_name, line_number, string_split(line, ',') AS f
  FROM fhv_csv_lines)"""

CONVERT_FHV_CSV_MONTHS_TO_PARQUET_SQL = f"""
SELECT regexp_extract(l.file_name, '_tripdata_([0-9]{{4}}-[0-9]{{2}})', 1) AS file_month,
  {', '.join(_by_header(n, t) for n, t in schemas.CONVERTED_FHV_COLUMNS)}
FROM {_FHV_LINES} l
JOIN (SELECT DISTINCT file_name, f AS names FROM {_FHV_LINES} x WHERE line_number = 1) h
  ON h.file_name = l.file_name
WHERE l.line_number > 1"""

# The history over the newest edition of each file.
APPLY_REISSUED_CSV_MONTHS_SQL = INGEST_GREEN_CSV_MONTHS_SQL.replace("trip_csv_lines", """(
  SELECT file_name, line_number, line FROM trip_csv_lines
  WHERE file_name NOT IN (SELECT file_name FROM reissued_csv_lines)
  UNION ALL SELECT file_name, line_number, line FROM reissued_csv_lines) newest""")

LAND_DELIVERED_FILES_SQL = """
WITH d AS (
  SELECT DISTINCT 1 AS delivery, file_name, line_number, line
  FROM (SELECT file_name, line_number, line FROM trip_csv_lines
        UNION ALL SELECT file_name, line_number, line FROM fhv_csv_lines)
  UNION ALL SELECT DISTINCT 2, file_name, line_number, line FROM reissued_csv_lines),
content AS (
  SELECT file_name, delivery, count(*) FILTER (line_number <> 1) AS data_lines,
    string_agg(line_number || ' ' || line, chr(10) ORDER BY line_number, line) AS text
  FROM d GROUP BY ALL),
files AS (
  SELECT file_name, count(DISTINCT text) AS editions, arg_max(data_lines, delivery) AS data_lines
  FROM content GROUP BY ALL),
texts AS (
  SELECT file_name, line, sum(CASE delivery WHEN 2 THEN 1 ELSE -1 END) AS more
  FROM d WHERE line_number <> 1 GROUP BY ALL),
changes AS (
  SELECT file_name, sum(greatest(more, 0)) AS added, sum(greatest(-more, 0)) AS removed
  FROM texts GROUP BY ALL)
SELECT file_name, regexp_extract(file_name, '^([a-z]+)_', 1) AS service,
  regexp_extract(file_name, '[0-9]{4}-[0-9]{2}') AS file_month, editions, data_lines,
  CASE WHEN editions > 1 THEN added ELSE 0 END AS added_lines,
  CASE WHEN editions > 1 THEN removed ELSE 0 END AS removed_lines
FROM files LEFT JOIN changes USING (file_name)"""

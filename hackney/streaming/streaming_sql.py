"""Reference SQL (DuckDB dialect) for decoding the trip topic and route sessions."""

from __future__ import annotations

_TIME = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$'"
_INT = r"'^[+-]?[0-9]+$'"
_DEC = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'"


def _text(field: str) -> str:
    return f"CASE WHEN ok THEN json_extract_string(payload, '$.{field}') END"


def _ts(field: str) -> str:
    t = _text(field)
    return (f"CASE WHEN regexp_matches({t}, {_TIME}) "
            f"THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S') END")


def _int(field: str) -> str:
    t = _text(field)
    return f"CASE WHEN regexp_matches({t}, {_INT}) THEN TRY_CAST({t} AS INTEGER) END"


def _dbl(field: str) -> str:
    t = _text(field)
    return f"CASE WHEN regexp_matches({t}, {_DEC}) THEN TRY_CAST({t} AS DOUBLE) END"


DECODED_CTE = f"""decoded AS (
  SELECT topic_partition, record_offset, publish_time,
    {_text('lpep_pickup_datetime')} AS lpep_pickup_datetime,
    {_text('lpep_dropoff_datetime')} AS lpep_dropoff_datetime,
    {_int('PULocationID')} AS PULocationID,
    {_int('DOLocationID')} AS DOLocationID,
    {_int('passenger_count')} AS passenger_count,
    {_dbl('trip_distance')} AS trip_distance,
    {_dbl('tip_amount')} AS tip_amount,
    {_ts('lpep_pickup_datetime')} AS pickup_timestamp,
    {_ts('lpep_dropoff_datetime')} AS dropoff_timestamp
  FROM (SELECT *, CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS ok
        FROM trip_messages) m)"""

DECODE_TRIP_MESSAGES_SQL = f"""WITH {DECODED_CTE}
SELECT topic_partition, record_offset, lpep_pickup_datetime, lpep_dropoff_datetime,
  PULocationID, DOLocationID, passenger_count, trip_distance, tip_amount,
  pickup_timestamp, dropoff_timestamp
FROM decoded"""

LAND_TRIP_STREAM_SQL = f"""WITH {DECODED_CTE}
SELECT lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID,
  passenger_count, trip_distance, tip_amount
FROM decoded d JOIN trip_messages m USING (topic_partition, record_offset)
WHERE CASE WHEN json_valid(m.payload) THEN json_type(m.payload) = 'OBJECT' ELSE false END"""

_SESSIONS = f"""WITH {DECODED_CTE},
e AS (SELECT PULocationID, DOLocationID, CAST(epoch(dropoff_timestamp) AS BIGINT) AS t,
             trip_distance, tip_amount
      FROM decoded WHERE dropoff_timestamp IS NOT NULL),
f AS (SELECT *, CASE WHEN t - lag(t) OVER w > 300 OR lag(t) OVER w IS NULL THEN 1 ELSE 0 END AS s
      FROM e WINDOW w AS (PARTITION BY PULocationID, DOLocationID ORDER BY t)),
g AS (SELECT *, sum(s) OVER (PARTITION BY PULocationID, DOLocationID ORDER BY t
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f),
sessions AS (
  SELECT make_timestamp(min(t) * 1000000) AS event_hour, PULocationID, DOLocationID,
         max(t) + 300 - min(t) AS session_duration, count(*) AS num_hits,
         sum(trip_distance) AS total_distance, sum(tip_amount) AS total_tip
  FROM g GROUP BY PULocationID, DOLocationID, sid)"""

ROUTE_SESSIONS_UPSERT_SQL = _SESSIONS + """
SELECT event_hour, PULocationID, DOLocationID, session_duration FROM sessions"""

ROUTE_SESSION_EVENT_COUNTS_SQL = _SESSIONS + """
SELECT event_hour, PULocationID, DOLocationID, num_hits, total_distance, total_tip
FROM sessions"""

MESSAGE_DISORDER_BY_PARTITION_SQL = f"""WITH {DECODED_CTE},
e AS (SELECT topic_partition, record_offset, CAST(epoch(dropoff_timestamp) AS BIGINT) AS t
      FROM decoded WHERE dropoff_timestamp IS NOT NULL),
l AS (SELECT topic_partition,
        greatest(coalesce(max(t) OVER (PARTITION BY topic_partition ORDER BY record_offset
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - t, 0), 0) AS lag
      FROM e)
SELECT topic_partition, count(*) AS events, count(*) FILTER (WHERE lag > 5) AS behind_5s,
       count(*) FILTER (WHERE lag > 15) AS behind_15s, CAST(max(lag) AS BIGINT) AS max_lag_seconds
FROM l GROUP BY topic_partition"""


def _problem_text(field: str) -> str:
    return f"CASE WHEN ok THEN json_extract_string(payload, '$.{field}') END"


def _given(field: str) -> str:
    t = _problem_text(field)
    return f"({t} IS NOT NULL AND {t} <> '')"


def _bad_time(field: str) -> str:
    t = _problem_text(field)
    return (f"({_given(field)} AND NOT coalesce(regexp_matches({t}, {_TIME}) "
            f"AND try_strptime({t}, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false))")


def _bad_int(field: str) -> str:
    t = _problem_text(field)
    return (f"({_given(field)} AND NOT coalesce(regexp_matches({t}, {_INT}) "
            f"AND TRY_CAST({t} AS INTEGER) IS NOT NULL, false))")


def _bad_dec(field: str) -> str:
    t = _problem_text(field)
    return f"({_given(field)} AND NOT regexp_matches({t}, {_DEC}))"


UNPARSEABLE_TRIP_MESSAGES_SQL = f"""WITH m AS (
  SELECT *, CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS ok
  FROM trip_messages)
SELECT topic_partition, record_offset, 'invalid_json' AS problem FROM m WHERE NOT ok
UNION ALL
SELECT topic_partition, record_offset, 'bad_pickup_time' FROM m
WHERE ok AND {_bad_time('lpep_pickup_datetime')}
UNION ALL
SELECT topic_partition, record_offset, 'bad_dropoff_time' FROM m
WHERE ok AND {_bad_time('lpep_dropoff_datetime')}
UNION ALL
SELECT topic_partition, record_offset, 'bad_number' FROM m
WHERE ok AND ({_bad_int('PULocationID')} OR {_bad_int('DOLocationID')}
              OR {_bad_int('passenger_count')} OR {_bad_dec('trip_distance')}
              OR {_bad_dec('tip_amount')})"""

# Positions of the message fields in the green CSV header (1-based).
_GREEN_FIELD_POS = {"lpep_pickup_datetime": 2, "lpep_dropoff_datetime": 3, "PULocationID": 6,
                    "DOLocationID": 7, "passenger_count": 8, "trip_distance": 9,
                    "tip_amount": 13}

PUBLISH_TRIP_EVENTS_SQL = """
SELECT json_object({fields}) AS value
FROM (SELECT string_split(line, ',') AS f
      FROM (SELECT DISTINCT file_name, line_number, line FROM trip_csv_lines) l
      WHERE file_name LIKE 'green_tripdata_2019-10%' AND line_number > 1) s""".format(
    fields=", ".join(f"'{k}', coalesce(f[{i}], '')" for k, i in _GREEN_FIELD_POS.items()))

STREAM_ZONE_PICKUPS_SQL = f"""WITH {DECODED_CTE},
e AS (SELECT DISTINCT lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID,
             passenger_count, trip_distance, tip_amount, pickup_timestamp
      FROM decoded WHERE pickup_timestamp IS NOT NULL)
SELECT window_start, PULocationID, borough, zone, trips, tips
FROM (SELECT time_bucket(INTERVAL 15 MINUTE, pickup_timestamp) AS window_start, PULocationID,
             count(*) AS trips, sum(tip_amount) AS tips
      FROM e GROUP BY ALL) c
LEFT JOIN taxi_zones z ON z.locationid = c.PULocationID"""


def _changed_id(field: str) -> str:
    t = f"json_extract_string(payload, '$.{field}')"
    return f"CASE WHEN regexp_matches({t}, {_INT}) THEN TRY_CAST({t} AS BIGINT) END AS {field}"


def _changed_time(name: str) -> str:
    texts = [f"json_extract_string(payload, '$.{p}_{name}')" for p in ("lpep", "tpep")]
    times = [f"CASE WHEN regexp_matches({t}, {_TIME}) THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S') END"
             for t in texts]
    return f"coalesce({', '.join(times)}) AS {name}"


def _changed_amount(field: str) -> str:
    t = f"json_extract_string(payload, '$.{field}')"
    return f"CASE WHEN regexp_matches({t}, {_DEC}) THEN TRY_CAST({t} AS DOUBLE) END AS {field}"


APPLY_TRIP_CHANGE_STREAM_SQL = f"""
SELECT topic, message_key, {_changed_id('VendorID')}, {_changed_time('pickup_datetime')},
  {_changed_time('dropoff_datetime')}, {_changed_id('PULocationID')}, {_changed_id('DOLocationID')},
  {_changed_id('passenger_count')}, {_changed_amount('trip_distance')},
  {_changed_amount('fare_amount')}, {_changed_amount('tip_amount')}, {_changed_amount('total_amount')}
FROM (SELECT * FROM trip_change_messages
      WHERE message_key IS NOT NULL AND (payload IS NULL OR CASE WHEN json_valid(payload)
        THEN json_type(payload) = 'OBJECT' ELSE false END)
      QUALIFY row_number() OVER (PARTITION BY topic, message_key
        ORDER BY publish_time DESC, topic_partition DESC, record_offset DESC) = 1) m
WHERE payload IS NOT NULL"""

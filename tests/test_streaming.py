"""Streaming jobs over a folder of message files, across restarts.

All messages here are made up for the test.
"""

import datetime as dt
import os

from hackney import schemas
from hackney.streaming import jobs, keyed_tables, sessions, zone_pickups

UTC = dt.timezone.utc


def _text(seconds: int) -> str:
    return dt.datetime.fromtimestamp(seconds, UTC).strftime("%Y-%m-%d %H:%M:%S")


def _msg(offset: int, drop: int, pu: int, do: int = 9) -> tuple:
    payload = (f'{{"lpep_pickup_datetime": "{_text(drop - 60)}", '
               f'"lpep_dropoff_datetime": "{_text(drop)}", "PULocationID": "{pu}", '
               f'"DOLocationID": "{do}", "passenger_count": "1", "trip_distance": "1.5", '
               f'"tip_amount": "0"}}')
    return (0, offset, dt.datetime(2025, 3, 1, tzinfo=UTC) + dt.timedelta(seconds=offset),
            None, payload)


def _add_file(spark, folder: str, name: str, rows) -> None:
    spark.createDataFrame(rows, schemas.TRIP_MESSAGES).coalesce(1).write.parquet(
        os.path.join(folder, name))


def test_no_event_is_in_two_sessions_after_a_late_message(spark, scratch_dir):
    found = []
    for i, rows in enumerate([[_msg(0, 1000, 1), _msg(1, 99999, 1)], [_msg(2, 800, 1)]]):
        _add_file(spark, f"{scratch_dir}/trip_messages.parquet", f"part={i}", rows)
        found.append(sorted((int(r.event_hour.replace(tzinfo=UTC).timestamp()), r.session_duration)
                            for r in jobs.route_sessions_upsert(spark, scratch_dir).collect()))
    assert found == [[(1000, 300), (99999, 300)]] * 2


def test_keyed_tables_merge_batches(spark, scratch_dir, monkeypatch):
    newest, sums = keyed_tables.newest_by(["k"]), keyed_tables.sums_by(["k"])
    table = spark.createDataFrame([], "k int, v int, batch long").schema

    def add(number, *rows):
        keyed_tables.add_batch(spark.createDataFrame([(*r, number) for r in rows], table),
                               f"{scratch_dir}/t", number, ["k"], newest, merge_every=3)

    def read():
        return sorted(((r.k, r.v) for r in keyed_tables.read_keyed(
            spark, f"{scratch_dir}/t", table, newest).collect()), key=lambda r: (r[0] is None, r))

    assert read() == []
    add(0, (1, 10), (None, 5))
    add(1, (1, 11), (2, 20))
    with monkeypatch.context() as broken:  # stopped between the merge and the switch
        broken.setattr(keyed_tables, "publish_folder", lambda *_: 1 / 0)
        try:
            add(2, (3, 30))
        except ZeroDivisionError:
            pass
    assert len(read()) == 4
    add(2, (3, 30))
    add(2, (3, 30))  # repeated after the switch
    add(3, (2, 21))
    assert read() == [(1, 11), (2, 21), (3, 30), (None, 5)]
    assert {n for n in os.listdir(f"{scratch_dir}/t") if "=" in n} == {"after=-1", "after=2", "upto=2"}
    rows = spark.createDataFrame([(1, 1, None), (1, 2, None)], "k int, v int, w double")
    assert sums(rows).first() == (1, 3, None)


def test_zone_pickups_count_copies_once_across_restarts(spark, scratch_dir, sf0001):
    src, table, ckpt = (f"{scratch_dir}/{x}" for x in ("topic", "table", "ckpt"))
    zones = spark.read.parquet(f"{sf0001}/taxi_zones.parquet")
    first, other = _msg(0, 1000, 1), _msg(1, 1000, 1, 8)
    nowhere = (0, 2, first[2], None, first[4].replace('"PULocationID": "1"', '"PULocationID": ""'))
    # The made-up copies arrive after a stop, and long after later trips.
    for i, rows in enumerate([[first, other, nowhere], [_msg(3, 999_999, 1)],
                              [_msg(4, 1000, 1), (0, 5, *nowhere[2:]), _msg(6, 1060 + 900, 1)]]):
        _add_file(spark, src, f"part{i}", rows)
        zone_pickups.run_zone_pickups(jobs.read_trip_stream(spark, f"{src}/*"), table, ckpt,
                                      available_now=True).awaitTermination()
    rows = zone_pickups.read_zone_pickups(spark, table, zones).collect()
    assert sorted((int(r.window_start.replace(tzinfo=UTC).timestamp()), r.PULocationID or 0, r.trips)
                  for r in rows) == [(900, 0, 1), (900, 1, 2), (1800, 1, 1), (999_900, 1, 1)]
    assert {(r.PULocationID, r.zone is None) for r in rows} == {(None, True), (1, False)}


def test_landing_resumes_without_duplicates(spark, scratch_dir):
    src = os.path.join(scratch_dir, "topic")
    out = os.path.join(scratch_dir, "landed")
    ckpt = os.path.join(scratch_dir, "ckpt")
    _add_file(spark, src, "a", [_msg(0, 1000, 1), _msg(1, 1100, 1)])
    # A made-up, deliberately truncated payload that must be set aside.
    bad = (0, 2, dt.datetime(2025, 3, 1, tzinfo=UTC), None, '{"lpep_pickup_datetime": "2019-')
    _add_file(spark, src, "b", [bad])
    for _ in range(2):
        stream = jobs.read_trip_stream(spark, os.path.join(src, "*"))
        jobs.run_landing(stream, out, out + "_rejects", ckpt, available_now=True).awaitTermination()
    _add_file(spark, src, "c", [_msg(3, 1200, 2)])
    stream = jobs.read_trip_stream(spark, os.path.join(src, "*"))
    jobs.run_landing(stream, out, out + "_rejects", ckpt, available_now=True).awaitTermination()
    landed = jobs.read_landed(spark, out)
    assert landed.columns == schemas.MESSAGE_FIELDS
    assert sorted(r.PULocationID for r in landed.collect()) == [1, 1, 2]
    assert spark.read.parquet(out + "_rejects").count() == 1


def test_batch_sessions_match_across_day_blocks(spark):
    # Events 200 s apart cross the midnight block border and form one session.
    rows = [(1, 2, dt.datetime.fromtimestamp(86_400 * 3 - 100 + 200 * i, UTC), 1.0, 0.5)
            for i in range(5)]
    events = spark.createDataFrame(
        rows, "PULocationID int, DOLocationID int, dropoff_timestamp timestamp, "
              "trip_distance double, tip_amount double")
    (s,) = sessions.route_sessions(events).collect()
    assert s.num_hits == 5 and s.session_duration == 800 + 300
    assert s.total_distance == 5.0


def test_topic_without_decodable_messages_lands_nothing(spark, scratch_dir):
    import datetime as dt

    from tests.conftest import data_dir
    from tests.tables import make_root

    # Deliberately broken payload, made up for the test.
    root = make_root(spark, scratch_dir, data_dir(), messages=[dict(
        topic_partition=0, record_offset=0, payload="{broken",
        publish_time=dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc))])
    landed = jobs.land_trip_stream(spark, root)
    assert landed.columns == schemas.MESSAGE_FIELDS and landed.count() == 0

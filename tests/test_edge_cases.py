"""Hand-computed edge cases on small made-up tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hackney.functions import nanos_to_timestamp, row_fingerprint, timestamp_text_utc
from hackney.plans import marts, models, quality, reports, staging
from hackney.plans.quality import DataTestError
from hackney.streaming import jobs
from tests.conftest import data_dir
from tests.tables import fhv, green, make_root, ns, yellow


def test_dedup_keeps_earlier_dropoff_and_drops_null_vendor(spark, scratch_dir):
    root = make_root(spark, scratch_dir, data_dir(), green=[
        green(dropoff="2020-04-10 10:30:00"),
        green(dropoff="2020-04-10 10:20:00"),
        green(vendor=None)])
    rows = staging.stage_green_trips(spark, root).collect()
    assert len(rows) == 1
    assert rows[0].dropoff_datetime == dt.datetime(2020, 4, 10, 10, 20)


def test_fhv_repeats_are_kept_and_fail_uniqueness(spark, scratch_dir):
    root = make_root(spark, scratch_dir, data_dir(), fhv=[fhv(), fhv()])
    assert staging.stage_fhv_trips(spark, root).count() == 2
    assert [r.n for r in quality.check_unique_tripid(spark, root).collect()] == [2]


def test_payment_codes_and_labels(spark, scratch_dir):
    trips = [green(pickup=f"2020-04-10 10:0{i}:00", payment=p) for i, p in enumerate([1, 2, 9, None])]
    root = make_root(spark, scratch_dir, data_dir(), green=trips)
    staged = staging.stage_green_trips(spark, root).orderBy("pickup_datetime").collect()
    assert [r.payment_type for r in staged] == [1, 2, 9, 0]
    assert [r.payment_type_description for r in staged] == ["Credit card", "Cash", "EMPTY", "EMPTY"]
    bad = quality.check_accepted_payment_types(spark, root).collect()
    assert sorted(r.payment_type for r in bad) == [0, 9]


def test_nanoseconds_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(1569888000600000000,), (1569888000500000000,),
                                (1569888000499999999,), (-1500000000,)], "n long")
    got = [r[0] for r in df.select(F.unix_seconds(nanos_to_timestamp("n"))).collect()]
    assert got == [1569888001, 1569888001, 1569888000, -2]


def test_known_zones_only_reach_the_fact_table(spark, scratch_dir):
    trips = [green(pickup=f"2020-04-10 10:0{i}:00", pu=pu) for i, pu in enumerate([1, 264, 999, None])]
    root = make_root(spark, scratch_dir, data_dir(), green=trips)
    assert [r.pickup_locationid for r in models.fact_frame(spark, root).collect()] == [1]
    failing = quality.check_zone_relationships(spark, root).where("column_name = 'pickup_locationid'")
    assert [r.locationid for r in failing.collect()] == [999]


def test_tripid_repeats_across_services(spark, scratch_dir):
    root = make_root(spark, scratch_dir, data_dir(), green=[green(vendor=1)], yellow=[yellow(vendor=1)])
    fact = models.fact_frame(spark, root).collect()
    assert len(fact) == 2 and fact[0].tripid == fact[1].tripid
    assert quality.tripid_across_services(spark, root).count() == 1


def test_growth_against_missing_and_zero_prior_quarters(spark, scratch_dir):
    def trip(day, total):
        return green(pickup=f"{day} 10:00:00", dropoff=f"{day} 10:10:00", total=total)
    root = make_root(spark, scratch_dir, data_dir(), green=[
        trip("2019-02-01", 100), trip("2020-02-01", 150),
        trip("2018-05-01", 80), trip("2020-05-01", 40),
        trip("2019-08-01", 0), trip("2020-08-01", 10)])
    out = {r.revenue_quarter: r for r in marts.quarterly_revenue_growth(spark, root).collect()}
    assert float(out[1].revenue_quarterly_yoy) == 0.5
    assert out[2].prev_revenue_quarterly_total_amount is None and out[2].revenue_quarterly_yoy is None
    assert out[3].revenue_quarterly_yoy is None


def test_null_revenue_fails_the_error_test(spark, scratch_dir):
    root = make_root(spark, scratch_dir, data_dir(), green=[green(total=None)])
    with pytest.raises(DataTestError):
        marts.quarterly_revenue_growth(spark, root)


def test_cash_only_fare_percentiles(spark, scratch_dir):
    trips = [green(pickup=f"2020-04-1{i} 10:00:00", dropoff=f"2020-04-1{i} 10:10:00", fare=f, payment=2)
             for i, f in enumerate([10.0, 20.0, 30.0, 40.0, -5.0])]
    trips.append(green(pickup="2020-04-18 10:00:00", dropoff="2020-04-18 10:10:00", fare=1000.0, payment=1))
    root = make_root(spark, scratch_dir, data_dir(), green=trips)
    (row,) = marts.monthly_fare_percentiles(spark, root).collect()
    assert row.fare_amout_p97 == pytest.approx(39.1)
    assert row.fare_amout_p95 == pytest.approx(38.5)
    assert row.fare_amout_p90 == pytest.approx(37.0)


def test_travel_time_p90(spark, scratch_dir):
    trips = [fhv(pickup="2019-11-05 08:00:00", dropoff=end) for end in
             ("2019-11-05 08:01:00", "2019-11-05 08:02:00", "2019-11-05 08:10:00")]
    root = make_root(spark, scratch_dir, data_dir(), fhv=trips)
    (row,) = marts.fhv_zone_travel_time_p90(spark, root).collect()
    assert row.trip_duration == 60 and row.trip_duration_p90 == pytest.approx(504.0)


def test_distance_bands(spark, scratch_dir):
    trips = [green(pickup=f"2019-10-05 10:{i:02d}:00", dropoff=f"2019-10-05 11:{i:02d}:00", distance=d)
             for i, d in enumerate([-1, 0, 1, 1.01, 3, 7, 10, 10.01, None])]
    trips.append(green(pickup="2019-10-31 23:50:00", dropoff="2019-11-01 00:10:00", distance=2.0))
    root = make_root(spark, scratch_dir, data_dir(), green=trips)
    got = {r.band: r.trips for r in reports.green_distance_bands(spark, root).collect()}
    assert got == {"up_to_1": 3, "1_to_3": 2, "3_to_7": 1, "7_to_10": 1, "over_10": 1}


def test_high_revenue_groups_by_id_not_name(spark, scratch_dir):
    trips = [green(pickup="2019-10-18 10:00:00", pu=56, total=7000.0),
             green(pickup="2019-10-18 11:00:00", pu=57, total=7000.0),
             green(pickup="2019-10-18 12:00:00", pu=74, total=13000.0)]
    root = make_root(spark, scratch_dir, data_dir(), green=trips)
    assert reports.high_revenue_pickup_zones(spark, root).count() == 0


def test_whole_hours_truncate(spark, scratch_dir):
    root = make_root(spark, scratch_dir, data_dir(),
                     yellow=[yellow(pickup="2020-01-01 00:59:00", dropoff="2020-01-01 02:01:00")])
    assert [r.trip_duration for r in reports.longest_trip_hours(spark, root).collect()] == [1]


def test_fingerprint_has_no_separator(spark):
    df = spark.createDataFrame([("1", "1", "23"), ("1", "12", "3")], "v string, pu string, do string")
    t = F.timestamp_seconds(F.lit(1569888000))
    fp = df.select(row_fingerprint("v", timestamp_text_utc(t), timestamp_text_utc(t), "pu", "do")).collect()
    assert fp[0][0] == fp[1][0] and len(fp[0][0]) == 16


def test_sessions_merge_within_gap(spark, scratch_dir):
    def msg(i, drop):
        t = dt.datetime.fromtimestamp(drop, dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
        return dict(topic_partition=0, record_offset=i, publish_time=dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc),
                    payload=f'{{"lpep_dropoff_datetime": "{t}", "PULocationID": "1", "DOLocationID": "2"}}')
    root = make_root(spark, scratch_dir, data_dir(),
                     messages=[msg(0, 1000), msg(1, 1300), msg(2, 1601)])
    from hackney.streaming import sessions
    got = sorted((r.event_hour.timestamp() if r.event_hour.tzinfo else
                  r.event_hour.replace(tzinfo=dt.timezone.utc).timestamp(), r.session_duration)
                 for r in jobs.route_sessions_upsert(spark, root).collect())
    assert got == [(1000, 600), (1601, 300)]


def test_next_pickups_equal_a_search_over_all_trips(spark):
    """Also across blocks of time, with ties and in a zone that holds most trips."""
    import random
    chance = random.Random(3)
    rows = []
    for _ in range(400):  # made-up trips
        start = chance.randrange(40) * 10
        rows.append((chance.choice("ab"), start, start + chance.randrange(1, 9) * 10,
                     chance.choice([1, 1, 1, 2, None]), chance.choice([1, 1, 2, 3, None])))
    trips = spark.createDataFrame(
        rows, "service string, from long, to long, pickup_zone long, dropoff_zone long")
    got = sorted((r.service, r.zone, r.at, r.next or -1) for r in
                 reports.next_pickups(trips, block_seconds=50).collect())
    assert got == sorted((s, zone, end, min((r[1] for r in rows if r[0] == s and r[3] == zone
                                             and r[1] >= end), default=-1))
                         for s, _, end, _, zone in rows if zone is not None)


def test_trip_times_round_to_the_nearest_second(spark, scratch_dir):
    half = ns("2020-01-01 00:00:00") + 499_999_999
    root = make_root(spark, scratch_dir, data_dir(), green=[
        green(pickup=half, dropoff=half + 1), green(pickup=half + 1, dropoff=half + 1_000_000_001, pu=3)])
    rows = reports.timed_trips(spark, root).select("from", "to").collect()
    start = ns("2020-01-01 00:00:00") // 1_000_000_000
    assert sorted(map(tuple, rows)) == [(start, start + 1), (start + 1, start + 2)]

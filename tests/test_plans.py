"""Physical plans: broadcast lookups, pushed filters, pruned partitions, no Python rows."""

import contextlib
import datetime as dt
import io

from hackney.plans import models, reports


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


_plan = _formatted


def test_zones_are_broadcast_and_scans_pushed(spark, sf001):
    text = _formatted(models.fact_frame(spark, sf001, (dt.date(2020, 4, 1), dt.date(2020, 5, 1))))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    assert "GreaterThanOrEqual(lpep_pickup_datetime" in text
    assert "WindowGroupLimit" in text


def test_month_marts_prune_partitions_and_columns(spark, sf001):
    models.build_fact_trips(spark, sf001)
    fact = models.fact_table(spark, sf001).where("pickup_year = 2020 AND pickup_month = 4")
    text = _formatted(fact.select("service_type", "fare_amount"))
    assert "PartitionFilters" in text and "pickup_year" in text
    read_schema = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "tip_amount" not in read_schema and "fare_amount" in read_schema


def test_raw_period_filters_reach_the_scan(spark, sf001):
    text = _formatted(reports.top_tip_dropoff_zones(spark, sf001))
    assert "LessThan(lpep_pickup_datetime" in text
    assert "ReadSchema: struct<PULocationID:bigint,DOLocationID:bigint" in text \
        or "ReadSchema: struct<lpep_pickup_datetime" in text


def test_taxi_trips_are_dealt_out_once_before_they_are_sorted(spark, sf001):
    text = _formatted(models.fact_frame(spark, sf001))
    assert text.count("rangepartitioning(") == 2  # green and yellow
    assert "hashpartitioning(" not in text


def test_for_hire_trips_are_dealt_out_before_zones_are_added(spark, sf001):
    text = _formatted(models.fhv_frame(spark, sf001))
    assert "rangepartitioning(pickup_datetime" in text


def test_copies_of_trips_are_looked_for_in_spans_of_time(spark, sf001):
    text = _formatted(reports.timed_trips(spark, sf001))
    assert text.count("rangepartitioning(") == 3 and "hashpartitioning(" not in text


def test_next_pickups_read_each_event_once(spark):
    trips = spark.createDataFrame(
        [("a", 0, 10, 1, 1)], "service string, from long, to long, pickup_zone long, dropoff_zone long")
    # A window up to its last row starts anew for every row.
    assert "unboundedfollowing" not in _formatted(reports.next_pickups(trips)).lower()

"""Relational building blocks on small made-up frames."""

import pytest
from pyspark.sql import functions as F

from hackney.operators import layout
from hackney.operators import relational as R
from hackney.operators.joins import bounded_broadcast, join_prior_year, join_route_zones
from hackney.operators.percentiles import exact_percentiles
from hackney.sources.sinks import query_view


@pytest.fixture()
def trips(spark):
    return spark.createDataFrame(
        [(1, "2019-10-01 10:00:00", 74, 75, 10.0), (1, "2019-10-31 23:59:59", 74, None, 20.0),
         (2, "2019-11-01 00:00:00", 999, 1, 30.0), (None, "2019-10-15 12:00:00", None, 74, None)],
        "v int, t string, pu bigint, do bigint, fare double").withColumn("t", F.to_timestamp("t"))


def test_period_and_calendar_filters(trips):
    assert R.filter_period(trips, "t", "2019-10-01", "2019-11-01").count() == 3
    assert R.filter_calendar(trips, "t", 2019, 10, 31).count() == 1
    assert R.filter_calendar(trips, "t", 2019).count() == 4


def test_projection_helpers(trips):
    assert R.project_present(trips, ["FARE", "missing", "v"]).columns == ["fare", "v"]
    assert R.project_rename(trips, {"vendor": "v", "twice": F.col("fare") * 2}).columns == [
        "vendor", "twice"]
    assert R.add_constants(trips, {"trip_type": (1, "bigint")}).first().trip_type == 1


def test_grouping_helpers(trips):
    assert R.count_rows(trips.limit(0)).first().rows == 0
    by_vendor = {r.v: r.rows for r in R.count_by(trips, ["v"]).collect()}
    assert by_vendor == {1: 2, 2: 1, None: 1}
    assert {r.v for r in R.filter_having(trips, ["v"], F.sum("fare"), lambda s: s > 25).collect()} == {1, 2}
    assert R.max_by_group(trips, ["v"], ["fare"]).where("v = 1").first().max_fare == 20.0


def test_route_zone_lookups_keep_unmatched(spark, trips, sf0001):
    zones = spark.read.parquet(f"{sf0001}/taxi_zones.parquet")
    got = {(r.pu, r.do): (r.pickup_zone, r.dropoff_zone)
           for r in join_route_zones(trips, zones, "pu", "do").collect()}
    assert got[(74, 75)][0] == "Larkspur North" and got[(999, 1)] == (None, "Harbor Field Airport")


def test_percentiles_agree_between_window_and_grouped_forms(trips):
    windowed = R.percentile_over(trips.where("fare IS NOT NULL"), "fare", [0.5], ["v"], ["p50"])
    grouped = exact_percentiles(trips, ["v"], "fare", [0.5], ["p50"])
    assert {(r.v, r.p50) for r in windowed.select("v", "p50").distinct().collect()} == {
        (r.v, r.p50) for r in grouped.collect()}


def test_prior_year_join_does_not_bridge_gaps(spark):
    cur = spark.createDataFrame([("G", 2018, 1), ("G", 2020, 5)], "s string, y int, n int")
    got = {r.y: r.prev for r in join_prior_year(cur, ["s"], "y", "n", "prev").collect()}
    assert got == {2018: None, 2020: None}


def test_bounded_broadcast_falls_back_beyond_bound(spark):
    small = spark.range(5)
    def hinted(df):
        return "broadcast" in str(df._jdf.queryExecution().logical()).lower()
    assert hinted(bounded_broadcast(small, 10))
    assert not hinted(bounded_broadcast(small, 3))


def test_query_view(trips):
    assert query_view(trips, "t_view", "SELECT count(*) AS n FROM t_view").first().n == 4


def test_tasks_stay_small_and_hold_equal_values_together(spark):
    rows = spark.range(20_000).selectExpr("id div 2 as at")
    tasks = (layout.spread_in_order(rows, "at", rows_per_task=500)
             .withColumn("task", F.spark_partition_id()))
    assert tasks.groupBy("task").count().agg(F.max("count")).first()[0] < 1500
    assert tasks.groupBy("at").agg(F.count_distinct("task").alias("n")).where("n > 1").count() == 0

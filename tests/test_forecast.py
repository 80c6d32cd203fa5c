"""The forecast of pickups per zone and hour.  All trips here are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from hackney.plans import forecast
from tests.conftest import data_dir
from tests.tables import fhv, green, make_root, yellow


def _root(spark, folder, later):
    start, rows = dt.datetime(2020, 8, 1), []
    for day in range(122):  # three trips every morning in one zone
        at = str(start + dt.timedelta(days=day, hours=8))
        rows.append((green(pickup=at, pu=5), yellow(pickup=at, pu=5), fhv(pickup=at, pu=5)))
    greens, yellows, fhvs = zip(*rows)
    return make_root(spark, folder, data_dir(), green=[*greens, *later], yellow=yellows, fhv=fhvs)


def test_forecast_repeats_a_steady_week_and_sees_nothing_later(spark, scratch_dir):
    later = [green(pickup=f"2020-12-0{d} 03:00:00", pu=7) for d in range(1, 6)] * 2
    first, second = (forecast.zone_demand_forecast(spark, _root(spark, f"{scratch_dir}/{i}", extra))
                     .withColumn("hour", F.hour("pickup_hour")).persist()
                     for i, extra in enumerate([[], later]))
    assert first.count() == second.count() == 265 * 31 * 24
    key = ["locationid", "pickup_hour"]
    assert first.select(*key, "predicted_trips").exceptAll(second.select(*key, "predicted_trips")).isEmpty()
    assert second.agg(F.sum("actual_trips")).first()[0] == 10 and first.where("actual_trips > 0").isEmpty()
    eight = first.where("locationid = 5 AND hour = 8").agg(F.min("predicted_trips")).first()[0]
    assert 2.5 < eight < 3.1 and first.where("predicted_trips < 0 OR predicted_trips IS NULL").isEmpty()


def test_forecast_beats_the_week_before(spark, sf001):
    rows = forecast.zone_demand_forecast(spark, sf001)
    hour = (F.unix_seconds("pickup_hour") / 3600).cast("long")
    first = int(dt.datetime(2020, 12, 1, tzinfo=dt.timezone.utc).timestamp()) // 3600
    before = forecast.hourly_pickups(spark, sf001, first - 168, first + 744 - 168).select(
        F.col("zone").alias("locationid"), (F.col("hour") + 168).alias("hour"), "trips")
    errors = rows.withColumn("hour", hour).join(before, ["locationid", "hour"], "left").agg(
        F.sum(F.pow(F.col("predicted_trips") - F.col("actual_trips"), 2)),
        F.sum(F.pow(F.coalesce("trips", F.lit(0)) - F.col("actual_trips"), 2))).first()
    assert errors[0] <= 0.7 * errors[1]

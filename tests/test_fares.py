"""Fare quotes.  All trips of the first test are made up for it."""

import datetime as dt
import os

from pyspark.sql import functions as F

from hackney.plans import fares
from tests.conftest import data_dir
from tests.tables import green, make_root, yellow


def _quotes(spark, folder, now, later=()):
    start = dt.datetime(2020, 9, 1)
    past = [dict(pickup=str(start + dt.timedelta(hours=7 * n)), distance=1 + n % 9, fare=4 * (2 + n % 9),
                 dropoff=str(start + dt.timedelta(hours=7 * n + 1))) for n in range(300)]
    root = make_root(spark, folder, data_dir(), green=[green(**t) for t in [*past, *now, *later]],
                     yellow=[yellow(pickup="2020-12-05 10:00:00", dropoff="2020-12-05 11:00:00", distance=4)])
    return {(r.service_type, r.trip_distance): r.quoted_fare
            for r in fares.upfront_fare_quotes(spark, root).collect()}


def test_quotes_follow_earlier_trips_and_nothing_later(spark, scratch_dir):
    now = [dict(pickup=f"2020-12-0{d} 10:00:00", dropoff=f"2020-12-0{d} 11:00:00", distance=x)
           for d, x in enumerate([5, 3, 0, -2, None, 500], 1) if x is not None]
    quotes = _quotes(spark, f"{scratch_dir}/1", now)
    assert abs(quotes["Green", 5] - 24) < 0.5 and abs(quotes["Green", 3] - 16) < 0.5
    assert quotes["Yellow", 4] > 0 and all(q >= 0 for q in quotes.values()) and len(quotes) == 6
    changed = [t | dict(fare=999, tip=50, dropoff="2020-12-20 10:00:00") for t in now]
    # A trip that began before the month and ended in it was not known at its start.
    later = [dict(pickup=f"2020-11-30 23:{m}:00", dropoff="2020-12-01 00:30:00", distance=5, fare=900)
             for m in range(10, 60)] + [dict(pickup="2020-12-09 10:00:00", distance=7, fare=1)]
    again = _quotes(spark, f"{scratch_dir}/2", changed, later)
    assert {k: again[k] for k in quotes} == quotes


def test_most_given_fares_are_quoted_closely(spark):
    for tables in ("sf0.001", "sf0.01"):
        rows = fares.upfront_fare_quotes(spark, os.path.join(data_dir(), tables))
        assert rows.where("quoted_fare IS NULL OR quoted_fare < 0").isEmpty()
        close = (F.abs(F.col("quoted_fare") - F.col("actual_fare")) <= 0.2 * F.col("actual_fare")).cast("int")
        share = rows.where("actual_fare > 0 AND trip_distance > 0").agg(F.avg(close)).first()[0]
        assert share >= 0.8, (tables, share)

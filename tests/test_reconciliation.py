"""Trips of the topics against those of the files.  The rows of the first test are made up."""

import datetime as dt
from collections import defaultdict

from hackney.plans import ingest, reconciliation
from hackney.streaming import trip_changes

SCHEMA = ("service string, VendorID long, pickup_datetime timestamp, dropoff_datetime timestamp, "
          "PULocationID long, DOLocationID long, total_amount double")


def _trips(spark, *rows):
    at = dt.datetime(2019, 5, 1)
    return spark.createDataFrame([("green", vendor, at, None, zone, 75, total)
                                  for vendor, zone, total in rows], SCHEMA)


def test_only_differences_are_listed(spark):
    files = _trips(spark, (1, 10, 0.1), (1, 10, 0.2), (None, 11, None), (2, 12, 5.0), (2, 12, 5.0), (2, 13, 7.0))
    topics = _trips(spark, (1, 10, 0.3), (1, 10, None), (None, 11, None), (2, 12, 5.0), (2, 14, None))
    got = {r.PULocationID: (r.file_rows, r.topic_rows, r.file_total, r.topic_total)
           for r in reconciliation.trip_differences(files, topics).collect()}
    assert got == {12: (2, 1, 10.0, 5.0), 13: (1, 0, 7.0, None), 14: (0, 1, None, None)}


def test_given_tables_equal_a_count_by_hand(spark, sf001):
    sides = defaultdict(lambda: [0, 0, None, None])
    files = ingest.convert_csv_months_to_parquet(spark, sf001).collect()
    topics = trip_changes.apply_trip_change_stream(spark, sf001).collect()
    for side, rows in enumerate((files, topics)):
        for r in rows:
            if r.pickup_datetime and r.pickup_datetime.year == 2019:
                service = r.topic.split("-")[0] if side else r.service
                trip = sides[(service, *[r[c] for c in reconciliation.TRIP[1:]])]
                trip[side] += 1
                if r.total_amount is not None:
                    trip[2 + side] = (trip[2 + side] or 0) + r.total_amount
    expected = {}
    for key, (a, b, x, y) in sides.items():
        x, y = (None if v is None else round(v, 2) for v in (x, y))
        if a != b or x != y:
            expected[key] = (a, b, x, y)
    rows = reconciliation.reconcile_trips_with_files(spark, sf001).collect()
    got = {tuple(r[c] for c in reconciliation.TRIP):
           (r.file_rows, r.topic_rows, r.file_total, r.topic_total) for r in rows}
    assert len(got) == len(rows) > 0 and len(got) < len(sides)
    assert got == expected

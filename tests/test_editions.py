"""Corrected editions of trip files.  All lines here are made up for the test."""

from pyspark.sql import functions as F

from hackney.plans import editions, ingest
from hackney.sources.loads import load_count


def _trip(minute, pu, fare, month="10"):
    return (f"2,2019-{month}-05 10:{minute:02}:00,2019-{month}-05 11:00:00,N,1,{pu},75,1,1.0,"
            f"{fare},0,0,0,0,,0,5,1,1,0")


def _files(spark, files):
    rows = [(f"green_tripdata_{name}_001.csv", n, line) for name, lines in files.items()
            for n, line in enumerate(["VendorID", *lines], 1)]
    return spark.createDataFrame(rows, "file_name string, line_number long, line string")


def _rows(history):
    return sorted((r.filename[15:22], r.PULocationID, float(r.fare_amount), str(r.pickup_date))
                  for r in history.collect())


def test_history_follows_new_editions(spark, scratch_dir):
    moved, kept = _trip(4, 9, 7), _trip(5, 10, 7, "11")
    old = {"2019-10": [_trip(1, 1, 5), _trip(2, 2, 5), _trip(3, 3, 5), _trip(3, 3, 5)],
           "2019-11": [_trip(2, 2, 6), moved, kept]}
    # One fare is corrected, one trip is only in the later file now, one comes from there.
    new = {"2019-10": [_trip(1, 1, 50), _trip(3, 3, 5), _trip(3, 3, 5), moved],
           "2019-12": [_trip(6, 11, 8, "12")]}
    lines, reissued = _files(spark, old), _files(spark, new)
    path = f"{scratch_dir}/history"
    ingest.ingest_csv_months(spark, lines, "green", path)
    got = _rows(editions.apply_reissued_files(spark, lines, reissued, "green", path))
    assert got == [("2019-10", "1", 50, "2019-10-05"), ("2019-10", "3", 5, "2019-10-05"),
                   ("2019-10", "3", 5, "2019-10-05"), ("2019-10", "9", 7, "2019-10-05"),
                   ("2019-11", "10", 7, "2019-11-05"), ("2019-11", "2", 6, "2019-10-05"),
                   ("2019-12", "11", 8, "2019-12-05")]
    fresh = ingest.ingest_csv_months(
        spark, _files(spark, {**old, **new}), "green", f"{scratch_dir}/fresh")
    assert got == _rows(fresh)
    # Applying them again writes nothing, and loading new files goes on from here.
    loads = load_count(spark, path)
    assert _rows(editions.apply_reissued_files(spark, lines, reissued, "green", path)) == got
    assert load_count(spark, path) == loads
    later = _files(spark, {"2020-01": [_trip(1, 1, 50), _trip(8, 8, 8)]})
    assert len(_rows(ingest.ingest_csv_months(spark, later, "green", path))) == len(got) + 1


def test_a_day_can_lose_all_its_trips(spark, scratch_dir):
    path = f"{scratch_dir}/history"
    lines = _files(spark, {"2019-10": [_trip(1, 1, 5), _trip(1, 1, 5, "11")]})
    ingest.ingest_csv_months(spark, lines, "green", path)
    reissued = _files(spark, {"2019-10": [_trip(1, 1, 5)]})
    got = editions.apply_reissued_files(spark, lines, reissued, "green", path)
    assert _rows(got) == [("2019-10", "1", 5, "2019-10-05")]


def test_given_editions_equal_a_load_of_the_newest_ones(spark, sf0001, scratch_dir):
    got = editions.apply_reissued_csv_months(spark, sf0001, history_path=f"{scratch_dir}/history")
    lines, reissued = (spark.read.parquet(f"{sf0001}/{t}.parquet")
                       for t in ("trip_csv_lines", "reissued_csv_lines"))
    fresh = ingest.ingest_csv_months(
        spark, editions.newest_editions(lines, reissued), "green", f"{scratch_dir}/fresh")
    key = F.xxhash64(*got.columns)
    sums = [h.agg(F.count("*"), F.sum(key.cast("decimal(20,0)"))).first() for h in (got, fresh)]
    assert sums[0] == sums[1] and sums[0][0] > 0

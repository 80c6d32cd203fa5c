"""From delivered files to the trip tables.  All lines here are made up for the test."""

import os

from hackney import schemas
from hackney.plans import deliveries
from hackney.sources.loads import load_count

GREEN = ",".join(schemas.GREEN_CSV_COLUMNS)
FHV = ",".join(n for n, _ in schemas.CONVERTED_FHV_COLUMNS)


def _green(day, minute, fare=5, pu=74):
    return f"2,{day} 10:{minute:02}:00,{day} 11:00:00,N,1.0,{pu},75,1,1.0,{fare},0,0,0,0,,0,5,1,1,0"


def _deliver(spark, root, table, name, header, lines):
    rows = [(name, n, line) for n, line in enumerate([header, *lines], 1)]
    spark.createDataFrame(rows, "file_name string, line_number long, line string").write.mode(
        "append").parquet(f"{root}/{table}.parquet")


def _months(path, load):
    return {f"{s}/{m}" for s in os.listdir(f"{path}/load={load}") if s.startswith("service=")
            for m in os.listdir(f"{path}/load={load}/{s}")}


def test_new_deliveries_reach_the_trip_tables(spark, sf0001, scratch_dir):
    root, out = f"{scratch_dir}/tables", f"{scratch_dir}/out"
    spark.read.parquet(f"{sf0001}/taxi_zones.parquet").write.parquet(f"{root}/taxi_zones.parquet")
    october = ("trip_csv_lines", "green_tripdata_2019-10_001.csv", GREEN,
               [_green("2019-10-05", 1), _green("2019-10-05", 1, 6), _green("2019-09-30", 2),
                _green("2019-10-05", 3, pu=264)])
    _deliver(spark, root, *october)
    _deliver(spark, root, "fhv_csv_lines", "fhv_tripdata_2019-10_001.csv.gz", FHV,
             ["B1,2019-10-01 00:00:00,2019-10-01 00:10:00,74.0,75,,B1"])

    def run():
        taxi, fhv = deliveries.update_trip_tables(spark, root, out)
        taxi, fhv = taxi.collect(), fhv.collect()
        assert len({(r.service_type, r.tripid) for r in taxi}) == len(taxi)
        return sorted(str(r.pickup_datetime)[5:16] for r in taxi), len(fhv)

    def loads():
        return [load_count(spark, f"{out}/{t}") for t in (
            "taxi/trips", "taxi/converted", "fhv/trips", "fhv/converted")]

    assert run() == (["09-30 10:02", "10-05 10:01"], 1) and loads() == [1, 1, 1, 1]
    assert run() == (["09-30 10:02", "10-05 10:01"], 1) and loads() == [1, 1, 1, 1]
    # A later file holds a trip of October again, and one of its own.
    _deliver(spark, root, "trip_csv_lines", "green_tripdata_2019-11_001.csv", GREEN,
             [_green("2019-10-05", 1), _green("2019-11-05", 4)])
    assert run() == (["09-30 10:02", "10-05 10:01", "11-05 10:04"], 1) and loads() == [2, 2, 1, 1]
    assert _months(f"{out}/taxi/trips", 1) == {"service=green/month=2019-10", "service=green/month=2019-11"}
    _deliver(spark, root, *october)  # the same file once more
    assert run() == (["09-30 10:02", "10-05 10:01", "11-05 10:04"], 1)


def test_given_files_give_one_row_for_each_trip(spark, sf0001, scratch_dir):
    trips = deliveries.csv_months_to_trip_tables(spark, sf0001, f"{scratch_dir}/out")
    assert trips.count() == trips.select("service_type", "tripid").distinct().count() > 0
    assert {r[0] for r in trips.select("service_type").distinct().collect()} == {"Green", "Yellow"}

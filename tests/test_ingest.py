"""CSV deliveries: typed parsing, insert-only history loads, conversions.

All file lines here are made up for the test.
"""

import gzip
import os

import pytest
from pyspark.sql import functions as F

from hackney import schemas
from hackney.plans import ingest
from hackney.sources.sinks import append_to_table
from hackney.sources import csv_files
from tests.conftest import data_dir
from tests.tables import make_root

GREEN_HEADER = ",".join(schemas.GREEN_CSV_COLUMNS)


def _green_line(vendor, pickup, dropoff, pu, do, extra=""):
    return (f"{vendor},{pickup},{dropoff},N,1,{pu},{do},1,2.5,10,0.5,0.5,1,0,,0.3,12.3,1,1,2.5"
            + extra)


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_number long, line string")


def test_history_load_is_insert_only_and_repeatable(spark, scratch_dir):
    a = "green_tripdata_2019-10_000.csv"
    b = "green_tripdata_2019-11_000.csv"
    same = _green_line(2, "2019-10-31 23:50:00", "2019-11-01 00:10:00", 74, 75)
    rows = [(a, 1, GREEN_HEADER), (a, 2, same), (a, 3, same),
            (a, 4, _green_line(1, "2019-10-02 08:00:00", "2019-10-02 08:10:00", 1, 23, ",9,9")),
            (b, 1, GREEN_HEADER), (b, 2, same),
            (b, 3, _green_line(1, "2019-11-02 08:00:00", "2019-11-02 08:10:00", 12, 3))]
    path = os.path.join(scratch_dir, "history")
    for _ in range(2):
        hist = ingest.ingest_csv_months(spark, _lines(spark, rows), "green", path)
        got = sorted((r.filename, r.PULocationID) for r in hist.collect())
        # Copies inside the first file both enter; the later file adds nothing for them.
        assert got == [(a, "1"), (a, "74"), (a, "74"), (b, "12")]
    # Redelivering a file (identical lines) adds nothing either.
    ingest.ingest_csv_months(spark, _lines(spark, rows + rows[:4]), "green", path)
    assert ingest.read_history(spark, path).count() == 4
    assert {str(r.pickup_date) for r in ingest.read_history(spark, path).collect()} == {
        "2019-10-31", "2019-10-02", "2019-11-02"}


def test_positional_parse_ignores_surplus_fields(spark):
    f = "green_tripdata_2019-10_000.csv"
    rows = [(f, 1, GREEN_HEADER),
            (f, 2, _green_line(2, "2019-10-01 08:00:00", "2019-10-01 08:05:00", 7, 8, ",x,y"))]
    (r,) = ingest.parse_typed(_lines(spark, rows), "green", keep=()).collect()
    assert r.VendorID == "2" and r.congestion_surcharge == 2.5 and r.ehail_fee is None


def test_convert_rewrites_only_converted_months(spark, scratch_dir):
    f10, f11 = "green_tripdata_2019-10_000.csv", "green_tripdata_2019-11_000.csv"
    line10 = _green_line(2, "2019-10-01 08:00:00", "2019-10-01 08:05:00", 7, 8)
    line11 = _green_line(2, "2019-11-01 08:00:00", "2019-11-01 08:05:00", 7, 8)
    out = os.path.join(scratch_dir, "converted")
    both = _lines(spark, [(f10, 1, GREEN_HEADER), (f10, 2, line10), (f11, 1, GREEN_HEADER),
                          (f11, 2, line11)])
    only11 = _lines(spark, [(f11, 1, GREEN_HEADER), (f11, 2, line11), (f11, 3, line11)])
    for lines in (both, only11):
        (ingest.convert_lines_to_parquet(lines).repartition("service", "file_month").write
         .mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("service", "file_month").parquet(out))
    got = spark.read.parquet(out).groupBy("file_month").count().orderBy("file_month").collect()
    assert [(r.file_month, r["count"]) for r in got] == [("2019-10", 1), ("2019-11", 2)]


def test_fractional_id_is_an_error(spark):
    f = "green_tripdata_2019-10_000.csv"
    line = _green_line("1.5", "2019-10-01 08:00:00", "2019-10-01 08:05:00", 7, 8)
    with pytest.raises(Exception):
        ingest.convert_lines_to_parquet(_lines(spark, [(f, 1, GREEN_HEADER), (f, 2, line)])).collect()


def test_table_name_from_file_stem():
    assert ingest.table_name_for("x/green_tripdata_2019-10_000.csv.gz") == "green_tripdata_2019-10_000"
    with pytest.raises(ValueError):
        ingest.table_name_for("green_tripdata_2019-10_000.parquet")


def test_csv_file_readers_plain_and_gzip(spark, scratch_dir):
    text = "\n".join([GREEN_HEADER,
                      _green_line(2, "2019-10-01 08:00:00", "2019-10-01 08:05:00", 7, 8),
                      _green_line(1, "2019-10-02 08:00:00", "2019-10-02 08:05:00", 9, 8, ",surplus")])
    plain = os.path.join(scratch_dir, "green_tripdata_2019-10_000.csv")
    zipped = os.path.join(scratch_dir, "green_tripdata_2019-11_000.csv.gz")
    with open(plain, "w") as fh:
        fh.write(text + "\n")
    with gzip.open(zipped, "wt") as fh:
        fh.write(text + "\n")
    typed = csv_files.scan_csv_typed(spark, [plain, zipped], "green", with_file_name=True)
    rows = typed.collect()
    assert len(rows) == 4
    assert {r.filename for r in rows} == {"green_tripdata_2019-10_000.csv",
                                          "green_tripdata_2019-11_000.csv"}
    inferred = csv_files.scan_csv(spark, plain)
    assert dict(inferred.dtypes)["PULocationID"] == "int"


def test_append_reports_added_and_total(spark, scratch_dir, sf0001):
    name = "appended_for_test"
    path = os.path.join(scratch_dir, "appended")
    for k in (1, 2):
        (row,) = append_to_table(spark.read.parquet(f"{sf0001}/green_trips.parquet"),
                                        name, path).collect()
        assert row.rows_added == 400 and row.table_rows == 400 * k


def test_publish_month_messages(spark, scratch_dir):
    f = "green_tripdata_2019-10_000.csv"
    rows = [(f, 1, GREEN_HEADER),
            (f, 2, _green_line(2, "2019-10-01 08:00:00", "2019-10-01 08:05:00", 7, 8)),
            (f, 3, _green_line(2, "2019-10-01 08:00:00", "2019-10-01 08:05:00", 7, 8)),
            ("green_tripdata_2019-11_000.csv", 1, GREEN_HEADER)]
    root = make_root(spark, scratch_dir, data_dir(), csv_lines=rows)
    from hackney.streaming import jobs
    msgs = jobs.publish_trip_events(spark, root).collect()
    assert len(msgs) == 2
    parsed = spark.createDataFrame(msgs).select(
        F.from_json("value", "map<string,string>").alias("m")).first().m
    assert parsed["PULocationID"] == "7" and parsed["tip_amount"] == "1"
    assert set(parsed) == set(schemas.MESSAGE_FIELDS)


def test_convert_csv_files_on_disk(spark, scratch_dir):
    path = os.path.join(scratch_dir, "green_tripdata_2019-10_000.csv.gz")
    with gzip.open(path, "wt") as fh:
        fh.write(GREEN_HEADER + "\n"
                 + _green_line(2, "2019-10-01 08:00:00", "2019-10-01 08:05:00", 7, 8) + "\n")
    out = os.path.join(scratch_dir, "converted_files")
    ingest.convert_csv_files_to_parquet(spark, [path], out)
    (r,) = spark.read.parquet(out).collect()
    assert (r.service, r.file_month, r.PULocationID, r.trip_type) == ("green", "2019-10", 7, 1)
    assert str(r.pickup_datetime) == "2019-10-01 08:00:00"


def test_convert_files_of_several_layouts_on_disk(spark, scratch_dir):
    # Made-up deliveries of three services, for-hire ids written as decimals.
    files = {
        "green_tripdata_2020-01_000.csv": [GREEN_HEADER, _green_line(
            2, "2020-01-01 08:00:00", "2020-01-01 08:05:00", 7, 8)],
        "yellow_tripdata_2020-01_000.csv": [
            "VendorID,tpep_pickup_datetime,PULocationID", "1,2020-01-02 09:00:00,5"],
        "fhv_tripdata_2020-01_000.csv": [
            "dispatching_base_num,pickup_datetime,dropOff_datetime,PUlocationID,DOlocationID,"
            "SR_Flag,Affiliated_base_number",
            "B00001 ,2020-01-03 10:00:00,2020-01-03 10:30:00,74.0,75.0,,b00002"]}
    folder = os.path.join(scratch_dir, "mixed_deliveries")
    os.mkdir(folder)
    for name, text in files.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("\n".join(text) + "\n")
    out = os.path.join(scratch_dir, "converted_mixed")
    ingest.convert_csv_files_to_parquet(spark, folder, out)
    rows = {r.service: r for r in spark.read.parquet(out).collect()}
    assert {s: (r.PULocationID, r.pickup_datetime.day) for s, r in rows.items()} == {
        "green": (7, 1), "yellow": (5, 2), "fhv": (74, 3)}
    assert (rows["fhv"].dispatching_base_num, rows["fhv"].Affiliated_base_number) == (
        "B00001 ", "b00002")
    assert rows["fhv"].dropoff_datetime.minute == 30 and rows["green"].SR_Flag is None


def test_month_file_load_infers_declared_types(spark, sf001):
    df = ingest.load_month_csv_to_database(spark, sf001)
    expected = [
        ("VendorID", "bigint"), ("lpep_pickup_datetime", "timestamp"),
        ("lpep_dropoff_datetime", "timestamp"), ("store_and_fwd_flag", "string"),
        ("RatecodeID", "bigint"), ("PULocationID", "bigint"), ("DOLocationID", "bigint"),
        ("passenger_count", "bigint"), ("trip_distance", "double"), ("fare_amount", "double"),
        ("extra", "double"), ("mta_tax", "double"), ("tip_amount", "double"),
        ("tolls_amount", "double"), ("ehail_fee", "double"), ("improvement_surcharge", "double"),
        ("total_amount", "double"), ("payment_type", "bigint"), ("trip_type", "bigint"),
        ("congestion_surcharge", "double")]
    assert df.dtypes == expected
    lines = spark.read.parquet(f"{sf001}/trip_csv_lines.parquet")
    name = ingest.default_month_file(lines)
    data = lines.where(f"file_name = '{name}' AND line_number > 1").select(
        "line_number", "line").distinct()
    assert df.count() == data.count()


def test_inferred_scan_covers_both_services(spark, sf001):
    df = ingest.scan_trip_csv_inferred(spark, sf001)
    types = dict(df.dtypes)
    assert types["lpep_pickup_datetime"] == "timestamp" and types["tpep_pickup_datetime"] == "timestamp"
    assert types["PULocationID"] == "bigint" and types["fare_amount"] == "double"
    lines = spark.read.parquet(f"{sf001}/trip_csv_lines.parquet").distinct()
    assert df.count() == lines.where("line_number > 1").count()

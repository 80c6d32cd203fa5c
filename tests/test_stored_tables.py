"""Stored tables follow their inputs and can be built by several sessions at once."""

import os
import shutil
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from hackney.plans import ingest, marts, models
from hackney.sources.sinks import append_to_table


def _copy(spark, source, target, names):
    os.makedirs(target, exist_ok=True)
    for name in names:
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{target}/{name}.parquet")


def test_marts_see_rows_added_after_the_first_build(spark, sf0001, scratch_dir):
    _copy(spark, sf0001, scratch_dir, ["green_trips", "yellow_trips", "fhv_trips", "taxi_zones"])
    before = models.fhv_table(spark, scratch_dir).count()
    assert marts.monthly_trips_by_service(spark, scratch_dir).count()
    later = spark.read.parquet(f"{sf0001}/fhv_trips.parquet")
    later.write.mode("append").parquet(f"{scratch_dir}/fhv_trips.parquet")
    assert models.fhv_table(spark, scratch_dir).count() == 2 * before


def test_interrupted_builds_are_ignored(spark, sf0001, scratch_dir):
    _copy(spark, sf0001, scratch_dir, ["green_trips", "yellow_trips", "taxi_zones"])
    place = models.fact_location(spark, scratch_dir)
    os.makedirs(f"{place.removeprefix('file:')}/0/_temporary")
    assert models.fact_table(spark, scratch_dir).count() > 0


def test_two_sessions_build_and_read_at_once(spark, sf0001, scratch_dir):
    _copy(spark, sf0001, scratch_dir,
          ["green_trips", "yellow_trips", "taxi_zones", "trip_csv_lines"])

    def work(session):
        return (models.fact_table(session, scratch_dir).count(),
                {r.service: r.rows for r in ingest.history_rows_by_source_file(
                    session, scratch_dir, "%").collect()})

    with ThreadPoolExecutor(3) as pool:
        one, *others = pool.map(work, [spark.newSession() for _ in range(3)])
    assert others == [one, one]


def test_history_takes_in_later_deliveries(spark, sf0001, scratch_dir):
    _copy(spark, sf0001, scratch_dir, ["trip_csv_lines"])
    before = {r.service: r.rows for r in
              ingest.history_rows_by_source_file(spark, scratch_dir, "%").collect()}
    path = f"{scratch_dir}/trip_csv_lines.parquet"
    lines = spark.read.parquet(path)
    # A made-up delivery: one green file again, three days later.
    name = lines.where("file_name like 'green%2019-05%'").agg(F.min("file_name")).first()[0]
    moved = (lines.where(F.col("file_name") == name).withColumn(
        "line", F.regexp_replace("line", "2019-05-", "2031-05-"))
        .withColumn("file_name", F.lit("in/green_tripdata_2031-05_001.csv")))
    moved.persist().count()
    moved.write.mode("append").parquet(path)
    after = {r.service: r.rows for r in
             ingest.history_rows_by_source_file(spark, scratch_dir, "%").collect()}
    assert after["green"] > before["green"] and after["yellow"] == before["yellow"]
    # Rows of files that are no longer delivered stay.
    shutil.rmtree(path)
    lines.sparkSession.createDataFrame([], lines.schema).write.parquet(path)
    kept = ingest.history_rows_by_source_file(spark, scratch_dir, "%").collect()
    assert {r.service: r.rows for r in kept} == after


def test_files_of_one_stem_count_apart(spark, scratch_dir):
    line = "2,2019-10-01 00:00:01,2019-10-01 00:10:00,N,1,74,75,1,1.0,5,0,0,0,0,,0,5,1,1,0"
    rows = [(f"green_tripdata_2019-10_001.csv{end}", n, text) for end in ("", ".gz")
            for n, text in ((1, "VendorID"), (2, line))]
    lines = spark.createDataFrame(rows, "file_name string, line_number long, line string")
    assert ingest.ingest_csv_months(spark, lines, "green", f"{scratch_dir}/history").count() == 1


def test_append_keeps_rows_of_other_sessions(spark, scratch_dir):
    rows = spark.range(4)
    path, name = f"{scratch_dir}/kept", "appended_by_two"
    assert append_to_table(rows, name, path).first() == (4, 4)
    spark.sql(f"DROP TABLE {name}")  # as in a session that does not know the table
    assert append_to_table(rows, name, path).first() == (4, 8)
    assert append_to_table(rows, name, f"{scratch_dir}/elsewhere").first() == (4, 12)

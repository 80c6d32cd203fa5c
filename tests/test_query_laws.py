"""Queries without reference SQL, checked against their laws at sf0.01."""

import os

from pyspark.sql import functions as F

from hackney.plans import build, ingest, staging
from hackney.streaming import sessions


def test_conversion_keeps_every_delivered_line(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "converted")
    converted = ingest.convert_csv_months_to_parquet(spark, sf001, out_path=out)
    lines = spark.read.parquet(f"{sf001}/trip_csv_lines.parquet").distinct()
    n = converted.count()
    assert n == lines.where("line_number > 1").count()
    months = {(r.service, r.file_month) for r in converted.select("service", "file_month").distinct().collect()}
    files = {(f.split("_")[0], f.split("_")[2]) for (f,) in
             lines.select("file_name").distinct().collect()}
    assert months == files
    # Converting again replaces the same partitions instead of adding to them.
    again = ingest.convert_csv_months_to_parquet(spark, sf001, out_path=out)
    assert again.count() == n


def test_trial_run_is_a_capped_subset_of_staging(spark, sf001):
    full = staging.stage_yellow_trips(spark, sf001)
    trial = staging.staging_trial_run(spark, sf001, "yellow", 100)
    rows = trial.collect()
    assert len(rows) == min(100, full.count())
    assert len({r.tripid for r in rows}) == len(rows)
    assert trial.join(full, full.columns, "left_anti").count() == 0
    assert staging.staging_trial_run(spark, sf001, "fhv", None).count() == \
        staging.stage_fhv_trips(spark, sf001).count()


def test_model_build_reports_all_declared_tests(spark, sf001):
    report = build.build_all_models(spark, sf001).collect()
    assert len(report) == 19
    assert {r.status for r in report} <= {"pass", "warn", "error"}
    assert spark.table("fact_trips").count() > 0 and spark.table("dim_fhv_trips").count() > 0


def test_append_law_through_the_job(spark, sf001):
    first = ingest.append_parquet_to_table(spark, sf001, "yellow_trips", table="law_append").first()
    second = ingest.append_parquet_to_table(spark, sf001, "yellow_trips", table="law_append").first()
    assert second.rows_added == first.rows_added
    assert second.table_rows == first.table_rows + first.rows_added

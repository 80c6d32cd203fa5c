"""The command-line runner and a uniqueness law of staging."""

import os

from hackney.__main__ import main
from hackney.plans import quality


def test_runner_prints_and_writes(spark, sf0001, scratch_dir, capsys):
    main(["plans.reports.green_distance_bands", sf0001])
    assert "up_to_1" in capsys.readouterr().out
    out = os.path.join(scratch_dir, "bands")
    main(["plans.reports.green_distance_bands", sf0001, "--out", out])
    assert spark.read.parquet(out).count() == 5


def test_taxi_staging_has_no_repeated_trip_keys(spark, sf001):
    assert quality.check_unique_tripid(spark, sf001, "green").count() == 0
    assert quality.check_unique_tripid(spark, sf001, "yellow").count() == 0

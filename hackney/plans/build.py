"""One entry point that builds every model in dependency order.

Staging relations are registered as views (they are cheap to recompute
and only feed the tables below); the zone dimension, the two trip tables
and the three marts are materialized; then the declared data tests run
against what was built and their report is written as a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hackney.plans import marts, models, quality, staging
from hackney.sources.sinks import materialize_table


def build_all_models(spark: SparkSession, root: str, enforce: bool = False) -> DataFrame:
    """Build views, dimension, trip tables and marts; return the test report.

    With ``enforce`` an error-severity test failure raises after the
    report has been written.
    """
    staging.staged_green(spark, root).createOrReplaceTempView("stg_green_tripdata")
    staging.staged_yellow(spark, root).createOrReplaceTempView("stg_yellow_tripdata")
    staging.staged_fhv(spark, root).createOrReplaceTempView("stg_fhv_tripdata")
    models.zone_dimension(spark, root)
    models.build_fact_trips(spark, root)
    models.build_dim_fhv_trips(spark, root)
    marts.quarterly_revenue_growth(spark, root)
    marts.monthly_fare_percentiles(spark, root)
    marts.fhv_zone_travel_time_p90(spark, root)
    report = materialize_table(quality.data_quality_report(spark, root), "data_test_results")
    if enforce:
        quality.enforce_data_tests(report)
    return report

"""Results do not depend on the session time zone the caller set."""

import pytest

from hackney.plans import ingest, marts, reports


@pytest.mark.parametrize("query", [marts.quarterly_revenue_growth, marts.monthly_trips_by_service,
                                   reports.hourly_pickup_profile, ingest.late_rows_by_file])
def test_same_result_from_a_non_utc_session(spark, sf0001, query):
    expected = sorted(map(tuple, query(spark, sf0001).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = sorted(map(tuple, query(spark, sf0001).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == expected

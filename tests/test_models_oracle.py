"""Staging and modelled tables equal their reference SQL at sf0.01."""

import pytest

from hackney.plans import ingest, models, staging
from hackney.plans import staging_sql as S
from tests.oracle import assert_same_rows

CASES = [
    ("stage_green_trips", staging.stage_green_trips, S.STAGE_GREEN_TRIPS_SQL),
    ("stage_yellow_trips", staging.stage_yellow_trips, S.STAGE_YELLOW_TRIPS_SQL),
    ("stage_fhv_trips", staging.stage_fhv_trips, S.STAGE_FHV_TRIPS_SQL),
    ("zone_dimension", models.zone_dimension, S.ZONE_DIMENSION_SQL),
    ("build_fact_trips", models.build_fact_trips, S.BUILD_FACT_TRIPS_SQL),
    ("build_dim_fhv_trips", models.build_dim_fhv_trips, S.BUILD_DIM_FHV_TRIPS_SQL),
    ("load_zone_lookup", ingest.load_zone_lookup, S.LOAD_ZONE_LOOKUP_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, query, sql):
    assert_same_rows(query(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, query, sql):
    assert_same_rows(query(spark, odd_dir), sql, odd_dir)

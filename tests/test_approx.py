"""Approximate queries stay within their stated error bounds (sf0.01)."""

import math
from collections import defaultdict

from hackney.plans import marts, models
from hackney.plans import marts_sql as M
from tests.oracle import duck_rows


def _rank_ok(values, got, p):
    """``got`` is a group value whose 1-based rank r has |r - ceil(p n)| <= ceil(0.01 n)."""
    n = len(values)
    target = math.ceil(p * n)
    tol = math.ceil(0.01 * n)
    ranks = [i + 1 for i, v in enumerate(sorted(values)) if v == got]
    return any(abs(r - target) <= tol for r in ranks)


def test_approx_fare_percentiles_rank_error(spark, sf001):
    fact = models.fact_frame(spark, sf001).where(
        "fare_amount > 0 AND trip_distance > 0 AND payment_type_description IN ('Cash', 'Credit card')")
    groups = defaultdict(list)
    for r in fact.selectExpr("service_type", "year(pickup_datetime) y", "month(pickup_datetime) m",
                             "CAST(fare_amount AS DOUBLE) f").collect():
        groups[(r.service_type, r.y, r.m)].append(r.f)
    out = marts.approx_fare_percentiles(spark, sf001).collect()
    assert len(out) == len(groups)
    for r in out:
        vals = groups[(r.service_type, r.pickup_year, r.pickup_month)]
        assert r.trips == len(vals)
        for p, name in ((0.5, "fare_p50"), (0.9, "fare_p90"), (0.95, "fare_p95"), (0.97, "fare_p97")):
            assert _rank_ok(vals, r[name], p), (r, name)
        assert r.fare_p50 <= r.fare_p90 <= r.fare_p95 <= r.fare_p97


def test_approx_route_p90_rank_error(spark, sf001):
    fhv = models.fhv_frame(spark, sf001)
    groups = defaultdict(list)
    for r in fhv.selectExpr("pickup_year", "pickup_month", "pickup_locationid", "dropoff_locationid",
                            "unix_seconds(dropoff_datetime) - unix_seconds(pickup_datetime) d").collect():
        groups[(r.pickup_year, r.pickup_month, r.pickup_locationid, r.dropoff_locationid)].append(r.d)
    out = marts.approx_route_travel_time_p90(spark, sf001).collect()
    assert len(out) == len(groups)
    for r in out:
        vals = groups[(r.pickup_year, r.pickup_month, r.pickup_locationid, r.dropoff_locationid)]
        timed = [v for v in vals if v is not None]
        assert r.trips == len(vals) and r.timed_trips == len(timed)
        if timed:
            assert _rank_ok(timed, r.duration_p90, 0.9)
        else:
            assert r.duration_p90 is None


def test_approx_distinct_routes_error(spark, sf001):
    _, exact = duck_rows(M.APPROX_DISTINCT_ROUTES_EXACT_SQL, sf001)
    want = {(s, y, m): (t, d) for s, y, m, t, d in exact}
    got = marts.approx_distinct_routes_monthly(spark, sf001).collect()
    assert len(got) == len(want)
    for r in got:
        trips, routes = want[(r.service_type, r.pickup_year, r.pickup_month)]
        assert r.trips == trips
        if routes < 100:
            assert r.routes == routes
        else:
            assert abs(r.routes - routes) <= 0.05 * routes

"""Each query equals its reference SQL (DuckDB) on the sf0.01 tables."""

import pytest

from hackney.plans import editions
from hackney.streaming import jobs
from hackney.streaming import streaming_sql as T


def test_published_messages_match_reference_sql(spark, sf001):
    import json
    from collections import Counter

    from tests.oracle import duck_rows
    got = Counter(json.dumps(json.loads(r.value), sort_keys=True)
                  for r in jobs.publish_trip_events(spark, sf001).collect())
    _, rows = duck_rows(T.PUBLISH_TRIP_EVENTS_SQL, sf001)
    want = Counter(json.dumps(json.loads(v), sort_keys=True) for (v,) in rows)
    assert got == want and sum(got.values()) > 0

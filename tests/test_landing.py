"""Landing of delivered files.  All lines here are made up for the test."""

import os

from hackney.plans import ingest_sql, landing
from hackney.sources.loads import load_count
from tests.conftest import data_dir
from tests.oracle import assert_same_rows

FIRST, SECOND = "green_tripdata_2019-10_001.csv", "green_tripdata_2019-11_001.csv"


def _files(spark, files):
    return spark.createDataFrame([(name, n, line) for name, lines in files.items()
                                  for n, line in enumerate(["header", *lines], 1)], landing.LINES)


def _editions(spark, path):
    return {r.name: (r.editions, r.data_lines, r.added_lines, r.removed_lines)
            for r in landing.current_editions(spark, path).collect()}


def _texts(spark, path):
    return sorted((r.file_name, r.line) for r in landing.landed_lines(spark, path).collect()
                  if r.line_number > 1)


def test_files_are_rewritten_only_when_their_content_changes(spark, scratch_dir):
    path = f"{scratch_dir}/landed"
    old = _files(spark, {FIRST: ["a", "a", "b"], SECOND: ["x"]})
    landing.land_delivery(old.union(old), "monthly", path)
    assert _editions(spark, path) == {FIRST: (1, 3, 0, 0), SECOND: (1, 1, 0, 0)}
    assert _texts(spark, path) == [(FIRST, "a"), (FIRST, "a"), (FIRST, "b"), (SECOND, "x")]

    # One file is corrected, the other one comes as it was.
    new = _files(spark, {FIRST: ["b", "a", "c", "B"], SECOND: ["x"]})
    landing.land_delivery(new, "corrections", path)
    now = {FIRST: (2, 4, 2, 1), SECOND: (1, 1, 0, 0)}
    assert _editions(spark, path) == now
    assert _texts(spark, path)[:4] == [(FIRST, "B"), (FIRST, "a"), (FIRST, "b"), (FIRST, "c")]
    folders = os.listdir(f"{path}/load=1")
    assert f"file_name={FIRST}" in folders and f"file_name={SECOND}" not in folders

    # The old source still shows its old edition, which is nothing new.
    for source, lines in (("monthly", old), ("corrections", new)):
        landing.land_delivery(lines, source, path)
    assert load_count(spark, path) == 2 and _editions(spark, path) == now

    # Lines in another order are another edition, though no text came or went.
    landing.land_delivery(_files(spark, {FIRST: ["a", "b", "c", "B"]}), "corrections", path)
    assert _editions(spark, path)[FIRST] == (3, 4, 0, 0)


def test_given_deliveries_equal_the_reference(spark, scratch_dir):
    for tables in ("sf0.01", "odd"):
        root, path = os.path.join(data_dir(), tables), f"{scratch_dir}/{tables}"
        if os.path.isdir(root):
            files = landing.land_delivered_files(spark, root, path)
            assert_same_rows(files, ingest_sql.LAND_DELIVERED_FILES_SQL, root)
            loads = load_count(spark, path)
            landing.land_delivered_files(spark, root, path)
            assert load_count(spark, path) == loads

"""Data tests and data-quality reports.

The project declares 19 data tests on the staged relations, the
for-hire trip table and the quarterly revenue mart.  ``data_quality_report``
runs them all as one Spark plan: each test is a one-row aggregate and the
rows are unioned, so identical subplans (the staging shuffles) are
computed once and reused.  An error-severity failure is reported in the
``status`` column; ``enforce_data_tests`` raises after all tests report.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.functions import ACCEPTED_PAYMENT_TYPES
from hackney.operators.joins import bounded_broadcast
from hackney.plans import models, staging
from hackney.plans.marts import DataTestError, quarterly_revenue_of
from hackney.plans.reports import nanos_instant
from hackney.sources import tables
from hackney.sources.sinks import materialize_table

def _test_row(failures: DataFrame, model: str, column: str, test: str,
              severity: str) -> DataFrame:
    """Shape a one-row ``failures`` aggregate as a report row."""
    return failures.select(
        F.lit(model).alias("model"), F.lit(column).alias("column_name"),
        F.lit(test).alias("test"), F.lit(severity).alias("severity"),
        F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures"))


def unique_failures(df: DataFrame, column: str) -> DataFrame:
    """Number of distinct non-NULL values occurring more than once."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
              .agg(F.count(F.lit(1)).alias("_n"))
              .agg(F.count_if(F.col("_n") > 1).alias("failures")))


def zone_keys(spark: SparkSession, root: str) -> DataFrame:
    """Location ids of the raw zone lookup (Unknown zones included)."""
    return bounded_broadcast(
        tables.read_zones(spark, root).select(F.col("locationid").alias("_parent_key")).distinct())


def _relations(spark: SparkSession, root: str, year: int = 2020) -> dict[str, Callable[[], DataFrame]]:
    return {
        "stage_green_trips": lambda: staging.staged_green(spark, root),
        "stage_yellow_trips": lambda: staging.staged_yellow(spark, root),
        "stage_fhv_trips": lambda: staging.staged_fhv(spark, root),
        "build_dim_fhv_trips": lambda: models.fhv_table(spark, root),
        "quarterly_revenue_growth": lambda: quarterly_revenue_of(
            models.fact_table(spark, root).where(F.col("pickup_year").isin(year - 1, year)),
            year),
    }


# (model, column, test, severity)
DECLARED_TESTS = [
    ("stage_green_trips", "tripid", "unique", "warn"),
    ("stage_green_trips", "tripid", "not_null", "warn"),
    ("stage_green_trips", "pickup_locationid", "relationships", "warn"),
    ("stage_green_trips", "dropoff_locationid", "relationships", "error"),
    ("stage_green_trips", "payment_type", "accepted_values", "warn"),
    ("stage_yellow_trips", "tripid", "unique", "warn"),
    ("stage_yellow_trips", "tripid", "not_null", "warn"),
    ("stage_yellow_trips", "pickup_locationid", "relationships", "warn"),
    ("stage_yellow_trips", "dropoff_locationid", "relationships", "warn"),
    ("stage_yellow_trips", "payment_type", "accepted_values", "warn"),
    ("stage_fhv_trips", "tripid", "unique", "warn"),
    ("stage_fhv_trips", "tripid", "not_null", "warn"),
    ("stage_fhv_trips", "pickup_locationid", "relationships", "warn"),
    ("stage_fhv_trips", "dropoff_locationid", "relationships", "warn"),
    ("build_dim_fhv_trips", "tripid", "unique", "warn"),
    ("build_dim_fhv_trips", "tripid", "not_null", "warn"),
    ("build_dim_fhv_trips", "pickup_locationid", "relationships", "warn"),
    ("build_dim_fhv_trips", "dropoff_locationid", "relationships", "warn"),
    ("quarterly_revenue_growth", "revenue_quarterly_total_amount", "not_null", "error"),
]


def _relation_report(rel: DataFrame, model: str, tests: list[tuple[str, str, str]],
                     parents: DataFrame) -> DataFrame:
    """Report rows for every test declared on one relation.

    All tests except uniqueness come from a single pass: location ids are
    matched against the broadcast zone keys, and each test is one
    conditional aggregate.  Uniqueness needs its own grouping by the
    column.  Both passes start from the same relation, so its shuffles are
    planned once and reused.
    """
    flagged = rel
    aggs = []
    for i, (column, test, _) in enumerate(tests):
        c = F.col(column)
        if test == "not_null":
            aggs.append(F.count_if(c.isNull()).alias(f"t{i}"))
        elif test == "relationships":
            key = f"_k{i}"
            flagged = flagged.join(parents.select(F.col("_parent_key").alias(key)),
                                   c == F.col(key), "left")
            aggs.append(F.count_if(c.isNotNull() & F.col(key).isNull()).alias(f"t{i}"))
        elif test == "accepted_values":
            bad = c.isNotNull() & ~c.isin(ACCEPTED_PAYMENT_TYPES)
            aggs.append(F.count_distinct(F.when(bad, c)).alias(f"t{i}"))
    parts = []
    if aggs:
        row = flagged.agg(*aggs)
        entries = [F.struct(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                            F.lit(test).alias("test"), F.lit(severity).alias("severity"),
                            F.col(f"t{i}").cast("bigint").alias("failures"))
                   for i, (column, test, severity) in enumerate(tests) if test != "unique"]
        parts.append(row.select(F.inline(F.array(*entries))))
    for column, test, severity in tests:
        if test == "unique":
            parts.append(_test_row(unique_failures(rel, column), model, column, test, severity))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Failure count and pass, warn or error status of the 19 data tests."""
    relations = _relations(spark, root)
    parents = zone_keys(spark, root)
    report = None
    for model, make in relations.items():
        tests = [(c, t, s) for m, c, t, s in DECLARED_TESTS if m == model]
        part = _relation_report(make(), model, tests, parents)
        report = part if report is None else report.unionByName(part)
    return report.withColumn(
        "status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity")))


def enforce_data_tests(report: DataFrame) -> DataFrame:
    """Raise once all tests have reported if any has status ``error``."""
    errors = report.where(F.col("status") == "error").select(
        "model", "column_name", "test", "failures").collect()
    if errors:
        detail = ", ".join(f"{r.model}.{r.column_name} {r.test} ({r.failures})" for r in errors)
        raise DataTestError(f"data tests failed with error severity: {detail}")
    return report


# --- checks returning the offending values ----------------------------

def check_unique_tripid(spark: SparkSession, root: str, relation: str = "fhv") -> DataFrame:
    """Trip keys occurring more than once in a staged relation, with counts."""
    rel = {"fhv": staging.staged_fhv, "green": staging.staged_green,
           "yellow": staging.staged_yellow}[relation](spark, root)
    return (rel.select("tripid").where(F.col("tripid").isNotNull())
               .groupBy("tripid").agg(F.count(F.lit(1)).alias("n"))
               .where(F.col("n") > 1))


def check_zone_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Per staged relation and location column, ids missing from the lookup."""
    parents = zone_keys(spark, root)
    rels = {"green": staging.staged_green(spark, root),
            "yellow": staging.staged_yellow(spark, root),
            "fhv": staging.staged_fhv(spark, root)}
    out = None
    for model, rel in rels.items():
        for column in ("pickup_locationid", "dropoff_locationid"):
            bad = (rel.select(F.col(column).alias("locationid"))
                      .where(F.col("locationid").isNotNull())
                      .join(parents, F.col("locationid") == F.col("_parent_key"), "left_anti")
                      .groupBy("locationid").agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                              "locationid", "rows"))
            out = bad if out is None else out.unionByName(bad)
    return out


def check_accepted_payment_types(spark: SparkSession, root: str) -> DataFrame:
    """Payment codes outside 1 to 6 in the staged taxi relations."""
    out = None
    for model, rel in (("green", staging.staged_green(spark, root)),
                       ("yellow", staging.staged_yellow(spark, root))):
        bad = (rel.where(~F.col("payment_type").isin(ACCEPTED_PAYMENT_TYPES))
                  .groupBy("payment_type").agg(F.count(F.lit(1)).alias("rows"))
                  .select(F.lit(model).alias("model"), "payment_type", "rows"))
        out = bad if out is None else out.unionByName(bad)
    return out


# --- raw-feed quality --------------------------------------------------

def _raw_feeds(spark: SparkSession, root: str) -> list[tuple[str, DataFrame, dict]]:
    """Raw feeds with their pickup/dropoff instants and location columns."""
    green = tables.read_green(spark, root)
    yellow = tables.read_yellow(spark, root)
    fhv = tables.read_fhv(spark, root)
    return [
        ("Green", green, dict(pickup=nanos_instant("lpep_pickup_datetime"),
                              pickup_raw=F.col("lpep_pickup_datetime"),
                              dropoff_raw=F.col("lpep_dropoff_datetime"),
                              pu="PULocationID", do="DOLocationID", taxi=True)),
        ("Yellow", yellow, dict(pickup=F.col("tpep_pickup_datetime"),
                                pickup_raw=F.col("tpep_pickup_datetime"),
                                dropoff_raw=F.col("tpep_dropoff_datetime"),
                                pu="PULocationID", do="DOLocationID", taxi=True)),
        ("FHV", fhv, dict(pickup=nanos_instant("pickup_datetime"),
                          pickup_raw=F.col("pickup_datetime"),
                          dropoff_raw=F.col("dropOff_datetime"),
                          pu="PUlocationID", do="DOlocationID", taxi=False)),
    ]


def invalid_trip_records(spark: SparkSession, root: str,
                         quarantine_table: str = "trip_quarantine") -> DataFrame:
    """Count raw rows breaking validity rules per service and rule.

    Every failing raw row is written once to ``quarantine_table`` with the
    list of rules it breaks and the row itself as JSON; the counts are
    read back from that table.
    """
    zones = tables.read_zones(spark, root).select(F.col("locationid").alias("_z"))
    zone_ids = bounded_broadcast(zones.distinct())
    flagged_all = None
    for service, raw, c in _raw_feeds(spark, root):
        pu = zone_ids.select(F.col("_z").alias("_pu_z"))
        do = zone_ids.select(F.col("_z").alias("_do_z"))
        row_json = F.to_json(F.struct(*[F.col(n) for n in raw.columns]))
        j = (raw.select(*raw.columns, row_json.alias("_row"))
                .join(pu, F.col(c["pu"]) == F.col("_pu_z"), "left")
                .join(do, F.col(c["do"]) == F.col("_do_z"), "left"))
        rules = [
            ("no_dropoff", c["dropoff_raw"].isNull()),
            ("dropoff_before_pickup", c["dropoff_raw"] < c["pickup_raw"]),
        ]
        if c["taxi"]:
            rules += [("negative_distance", F.col("trip_distance") < 0),
                      ("negative_total", F.col("total_amount") < 0)]
        rules += [("unknown_pickup_zone", F.col("_pu_z").isNull()),
                  ("unknown_dropoff_zone", F.col("_do_z").isNull())]
        broken = F.filter(
            F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]),
            lambda x: x.isNotNull())
        flagged = (j.select(F.lit(service).alias("service"), broken.alias("rules"),
                            F.col("_row").alias("raw_row"))
                    .where(F.size("rules") > 0))
        flagged_all = flagged if flagged_all is None else flagged_all.unionByName(flagged)
    quarantine = materialize_table(flagged_all, quarantine_table, partition_by=["service"])
    return (quarantine.select("service", F.explode("rules").alias("rule"))
            .groupBy("service", "rule").agg(F.count(F.lit(1)).alias("rows")))


def _key_groups(raw: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per trip key: rows and number of distinct row variants."""
    variants = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_rows"))
    return variants.groupBy(*keys).agg(F.sum("_rows").alias("rows"),
                                       F.count(F.lit(1)).alias("variants"))


def duplicate_trip_groups(spark: SparkSession, root: str) -> DataFrame:
    """Repeated trip keys per raw feed: groups, conflicting groups, surplus rows.

    Rows are compared on every column with NULLs equal by grouping on all
    columns first; this pre-aggregation also collapses exact copies
    map-side.
    """
    feeds = [
        ("Green", tables.read_green(spark, root), ["VendorID", "lpep_pickup_datetime"]),
        ("Yellow", tables.read_yellow(spark, root), ["VendorID", "tpep_pickup_datetime"]),
        ("FHV", tables.read_fhv(spark, root), ["dispatching_base_num", "pickup_datetime"]),
    ]
    out = None
    for service, raw, keys in feeds:
        keyed = raw.where(F.col(keys[0]).isNotNull())
        g = _key_groups(keyed, keys).where(F.col("rows") > 1)
        row = g.agg(
            F.count(F.lit(1)).alias("groups"),
            F.count_if(F.col("variants") > 1).alias("conflicting_groups"),
            F.coalesce(F.sum(F.col("rows") - 1), F.lit(0)).cast("bigint").alias("surplus_rows"),
        ).select(F.lit(service).alias("service"), "*")
        out = row if out is None else out.unionByName(row)
    return out


def fhv_base_text_variants(spark: SparkSession, root: str) -> DataFrame:
    """Dispatching bases stored under several spellings (case, blanks)."""
    per_text = (tables.read_fhv(spark, root)
                .where(F.col("dispatching_base_num").isNotNull())
                .groupBy("dispatching_base_num").agg(F.count(F.lit(1)).alias("_rows")))
    canonical = F.upper(F.regexp_replace("dispatching_base_num", r"^\s+|\s+$", ""))
    return (per_text.groupBy(canonical.alias("canonical_base"))
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("_rows").alias("rows"))
            .where(F.col("variants") >= 2))


def tripid_across_services(spark: SparkSession, root: str) -> DataFrame:
    """Trip keys held by both a green and a yellow fact row."""
    return (models.fact_table(spark, root)
            .groupBy("tripid")
            .agg(F.count_if(F.col("service_type") == "Green").alias("green_rows"),
                 F.count_if(F.col("service_type") == "Yellow").alias("yellow_rows"))
            .where((F.col("green_rows") > 0) & (F.col("yellow_rows") > 0)))


def fact_build_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Account for every raw trip row: no key, duplicate, unknown zone or kept."""
    feeds = [
        ("Green", tables.read_green(spark, root), ["VendorID", "lpep_pickup_datetime"], True),
        ("Yellow", tables.read_yellow(spark, root), ["VendorID", "tpep_pickup_datetime"], True),
        ("FHV", tables.read_fhv(spark, root), ["dispatching_base_num", "pickup_datetime"], False),
    ]
    kept = (models.fact_table(spark, root).groupBy("service_type")
            .agg(F.count(F.lit(1)).alias("output_rows"))
            .unionByName(models.fhv_table(spark, root)
                         .agg(F.count(F.lit(1)).alias("output_rows"))
                         .select(F.lit("FHV").alias("service_type"), "output_rows")))
    rows = None
    for service, raw, keys, dedup in feeds:
        if dedup:
            # Count rows per trip key once; the key groups give both the
            # raw totals and the number of rows staging keeps.
            per_key = raw.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
            row = per_key.agg(
                F.sum("_n").alias("raw_rows"),
                F.coalesce(F.sum(F.when(F.col(keys[0]).isNull(), F.col("_n"))), F.lit(0))
                .alias("null_key_rows"),
                F.count_if(F.col(keys[0]).isNotNull()).alias("staged_rows"))
        else:
            row = raw.agg(F.count(F.lit(1)).alias("raw_rows"),
                          F.count_if(F.col(keys[0]).isNull()).alias("null_key_rows"),
                          F.count_if(F.col(keys[0]).isNotNull()).alias("staged_rows"))
        row = row.select(F.lit(service).alias("service_type"), "*")
        rows = row if rows is None else rows.unionByName(row)
    joined = rows.join(kept, "service_type", "left").fillna(0, ["output_rows"])
    return joined.select(
        "service_type", F.col("raw_rows").cast("bigint").alias("raw_rows"),
        F.col("null_key_rows").cast("bigint").alias("null_key_rows"),
        (F.col("raw_rows") - F.col("null_key_rows") - F.col("staged_rows"))
        .cast("bigint").alias("duplicate_rows_removed"),
        (F.col("staged_rows") - F.col("output_rows")).cast("bigint").alias("unknown_zone_rows"),
        F.col("output_rows").cast("bigint").alias("output_rows"))

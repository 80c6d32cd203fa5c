"""Landing of delivered trip files: the current lines of each file, stored once.

Deliveries overlap: a file comes again, unchanged or in a corrected edition.
The landing table holds one partition for each file, which is replaced only
if the file's content changes, so jobs that read it need not look for
repeated lines themselves.  Each load carries its part of the register of
editions, so lines and register always agree.

The register also notes what each source last delivered of a file.  A source
that still shows an old edition has delivered nothing new, so it can be
landed again at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.config import output_root, run_key, use_utc
from hackney.operators.joins import bounded_broadcast
from hackney.sources import csv_lines, tables
from hackney.sources.loads import load_count, read_loads, replace_partitions, replaced_partitions

LINES = "file_name string, line_number long, line string"
# What the register holds of a file: its current edition and how that differs from the one before.
EDITION = "digest string, editions long, data_lines long, added_lines long, removed_lines long"
REGISTER = f"name string, source string, {EDITION}"
EDITION_COLUMNS = [c.split()[0] for c in EDITION.split(", ")]


def file_digests(lines: DataFrame) -> DataFrame:
    """One row for each file: its ``name`` and a digest of its distinct lines.

    Only hashes of the lines are shuffled.
    """
    return (lines.select(F.col("file_name").alias("name"), "line_number", F.xxhash64("line").alias("text"))
            .distinct().groupBy("name")
            .agg(F.concat_ws(" ", F.count(F.lit(1)), F.sum(F.xxhash64("line_number", "text").cast(
                "decimal(20,0)"))).alias("digest")))


def _register(spark: SparkSession, path: str) -> DataFrame:
    known = replaced_partitions(spark, path, REGISTER)
    return known if known is not None else spark.createDataFrame([], f"{REGISTER}, load int")


def current_editions(spark: SparkSession, path: str) -> DataFrame:
    """One row for each landed file: ``name`` and the columns of EDITION."""
    newest = F.max_by(F.struct(*EDITION_COLUMNS), "load").alias("_e")
    return _register(spark, path).groupBy("name").agg(newest).select("name", "_e.*")


def landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """The current lines of every landed file, none repeated."""
    schema = spark.createDataFrame([], LINES).schema
    return read_loads(spark, path, ["file_name"], schema)


def line_changes(new: DataFrame, old: DataFrame) -> DataFrame:
    """Per file: data lines now, and how many came and went, wherever they stand."""
    both = new.select("file_name", "line_number", "line", F.lit(1).alias("n")).union(
        old.select("file_name", "line_number", "line", F.lit(-1).alias("n")))
    is_data = F.col("line_number") > 1
    texts = both.groupBy("file_name", "line").agg(
        F.coalesce(F.sum(F.when(is_data, F.col("n"))), F.lit(0)).alias("more"),
        F.count_if(is_data & (F.col("n") > 0)).alias("now"))
    return texts.groupBy(F.col("file_name").alias("name")).agg(
        F.sum("now").alias("data_lines"), F.sum(F.greatest("more", F.lit(0))).alias("added_lines"),
        F.sum(F.greatest(-F.col("more"), F.lit(0))).alias("removed_lines"))


def land_delivery(lines: DataFrame, source: str, path: str) -> None:
    """Bring the landing table at ``path`` up to what ``source`` delivers in ``lines``.

    Nothing is written if the source shows each file as it did before.  An
    edition with the content of the current one is noted, but does not
    count and rewrites nothing.
    """
    spark = lines.sparkSession
    while True:
        load = load_count(spark, path)
        seen = (_register(spark, path).where(F.col("source") == source)
                .groupBy("name").agg(F.max_by("digest", "load").alias("digest")))
        new = file_digests(lines).join(seen, ["name", "digest"], "left_anti")
        now = current_editions(spark, path)
        # From here on one row for each file, with its current edition if it has one.
        new = (new.withColumnRenamed("digest", "delivered").join(now, "name", "left")
               .withColumn("changed", ~F.col("digest").eqNullSafe(F.col("delivered"))).checkpoint())
        if new.isEmpty():
            return
        changed = bounded_broadcast(new.where("changed").select(F.col("name").alias("file_name")))
        rows = csv_lines.file_lines(lines.join(changed, "file_name", "left_semi")).checkpoint()
        before = landed_lines(spark, path).join(changed, "file_name", "left_semi")
        counts = line_changes(rows, before).select(
            F.col("name"), *[F.col(c).alias(f"_{c}") for c in EDITION_COLUMNS[2:]])
        first = F.col("editions").isNull()
        edition = {
            "digest": F.col("delivered"),
            "editions": F.coalesce("editions", F.lit(0)) + F.col("changed").cast("long"),
            "data_lines": F.coalesce("_data_lines", "data_lines"),
            "added_lines": F.when(first, 0).otherwise(F.coalesce("_added_lines", "added_lines")),
            "removed_lines": F.when(first, 0).otherwise(F.coalesce("_removed_lines", "removed_lines"))}
        register = new.join(counts, "name", "left").select(
            # Without a partition's name, a row of the register replaces nothing.
            F.when(F.col("changed"), F.col("name")).alias("file_name"), "name",
            F.lit(source).alias("source"), *[c.alias(n) for n, c in edition.items()])
        if replace_partitions(rows, path, ["file_name"], register, load):
            return


def land_delivered_files(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Land all delivered files, then the reissued ones; return each file's editions.

    ``added_lines`` and ``removed_lines`` compare a file's data lines with
    those of its edition before; both are 0 for a file with one edition.
    """
    use_utc(spark)
    path = path or f"{output_root(spark)}/landed_files/{run_key(root)}"
    for source in (tables.CSV_LINES, tables.FHV_CSV_LINES, tables.REISSUED_CSV_LINES):
        land_delivery(tables.read_csv_lines(spark, root, source), source, path)
    return current_editions(spark, path).select(
        F.col("name").alias("file_name"), csv_lines.service_of("name").alias("service"),
        csv_lines.file_month_of("name").alias("file_month"), *EDITION_COLUMNS[1:])

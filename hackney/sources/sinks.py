"""Writers: materialized tables, file rewrites, appends and JDBC loads."""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.config import output_root, run_key


def table_location(spark: SparkSession, name: str) -> str:
    return f"{output_root(spark)}/{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of its file system (no listing)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def complete_output(spark: SparkSession, path: str) -> bool:
    """Whether a job finished writing ``path`` (its success marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def materialize_table(df: DataFrame, name: str,
                      partition_by: Sequence[str] | None = None,
                      path: str | None = None, rebalance: bool = True) -> DataFrame:
    """Replace table ``name`` with the rows of ``df`` and return the table.

    Rows are brought together by partition value before they are written.
    ``rebalance=False`` spares this for rows that lie together already.

    Every build is written to a new folder under ``path`` (default: under
    the session's warehouse folder), and the catalog's table then points
    to it.  Earlier builds stay, as other sessions may be reading them.
    """
    spark = df.sparkSession
    build = f"{path or table_location(spark, name)}/{uuid4().hex}"
    writer = df.write
    if partition_by:
        # Adaptive execution splits a large partition value over several
        # tasks and packs small ones together.
        laid_out = df.hint("rebalance", *partition_by) if rebalance else df
        writer = laid_out.write.partitionBy(*partition_by)
    writer.parquet(build)
    try:
        spark.sql(f"DROP TABLE IF EXISTS `{name}`")
        spark.catalog.createTable(name, path=build, source="parquet")
        if partition_by:
            spark.catalog.recoverPartitions(name)
    except AnalysisException as e:
        # Another session has named a build of its own at the same moment.
        if e.getCondition() not in ("TABLE_OR_VIEW_ALREADY_EXISTS", "TABLE_OR_VIEW_NOT_FOUND"):
            raise
    return spark.read.parquet(build)


def complete_build(spark: SparkSession, path: str) -> str | None:
    """A finished build under ``path``; interrupted ones do not count."""
    if not path_exists(spark, path):
        return None
    return next((b for b in sorted(_children(spark, path)) if complete_output(spark, b)), None)


def _children(spark: SparkSession, path: str) -> list[str]:
    folder, fs = _file_system(spark, path)
    return [f.getPath().toString() for f in fs.listStatus(folder)]


def child_names(spark: SparkSession, path: str) -> list[str]:
    """The names of files and folders directly under ``path``."""
    return [child.rsplit("/", 1)[-1] for child in _children(spark, path)]


def _file_system(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def input_state(spark: SparkSession, *paths: str) -> str:
    """A key for the files at ``paths``: it changes when files are added or changed."""
    found = []
    for path in paths:
        folder, fs = _file_system(spark, path)
        files = fs.listFiles(folder, True)
        while files.hasNext():
            f = files.next()
            found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return run_key(*sorted(found))


def publish_folder(spark: SparkSession, work: str, path: str) -> bool:
    """Move the finished folder ``work`` to ``path``; false if ``path`` is taken."""
    jvm = spark.sparkContext._jvm
    fs = jvm.org.apache.hadoop.fs
    source, target = fs.Path(work), fs.Path(path)
    files = fs.FileContext.getFileContext(
        source.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    options = spark.sparkContext._gateway.new_array(fs.Options.Rename, 0)
    try:
        files.rename(source, target, options)
    except Py4JJavaError:
        if path_exists(spark, path):
            return False
        raise
    return True


def rewrite_parquet(df: DataFrame, path: str, files: int = 4) -> None:
    """Overwrite ``path`` with the rows of ``df`` in ``files`` similar files.

    A round-robin repartition spreads rows evenly over the files.
    """
    df.repartition(files).write.mode("overwrite").parquet(path)


def append_to_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Append ``df`` to table ``name``, nothing deduplicated.

    A table that the catalog knows keeps its own location.  One that it
    does not know is created at ``path``, with the rows that are there.
    Returns one row: ``rows_added`` and the table's new ``table_rows``.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        path = path or table_location(spark, name)
        if not path_exists(spark, path):
            df.limit(0).write.parquet(path)
        spark.catalog.createTable(name, path=path, source="parquet")
    added = df.count()
    df.select(*spark.table(name).columns).write.insertInto(name)
    spark.catalog.refreshTable(name)
    return spark.createDataFrame(
        [(added, spark.table(name).count())], "rows_added bigint, table_rows bigint")


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               batch_size: int = 100_000, properties: dict | None = None) -> None:
    """Write ``df`` to a database table in batches of ``batch_size`` rows.

    Each Spark partition opens its own connection, so the load runs in
    parallel; ``numPartitions`` caps the number of connections.
    """
    (df.write.mode(mode)
       .option("batchsize", batch_size)
       .jdbc(url, _quote_identifier(table), properties=properties or {}))


def _quote_identifier(name: str) -> str:
    # File stems such as green_tripdata_2019-10 contain '-'.
    return '"' + name.replace('"', '""') + '"'


def query_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Name ``df`` as a temporary view and run ``sql`` against it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)


def append_partitioned_by_day(df: DataFrame, path: str, ts: str,
                              day_col: str = "pickup_date") -> None:
    """Append ``df`` with a date derived from ``ts``, partitioned by that date.

    Rows are grouped by day before writing, so each task writes few files.
    """
    dated = df.withColumn(day_col, F.to_date(ts))
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (dated.repartition(tasks, day_col).write.mode("append")
     .partitionBy(day_col).parquet(path))

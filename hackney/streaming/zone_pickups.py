"""Trips and tips per pickup zone and quarter hour, live from the trip topic.

Producers send messages again, sometimes much later, so events are told
apart by a digest of all their fields that the stream remembers for good,
16 bytes in text for each event, in the state store on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney import schemas
from hackney.config import checkpoint_root, output_root, run_key
from hackney.operators.joins import bounded_broadcast
from hackney.sources import tables
from hackney.streaming.decode import decode_messages
from hackney.streaming.jobs import read_trip_stream, start_stream, use_rocksdb
from hackney.streaming.keyed_tables import add_batch, read_keyed, sums_by

KEY = ["window_start", "PULocationID"]
WINDOW_SECONDS = 900


def distinct_pickups(messages: DataFrame) -> DataFrame:
    """One row for each trip event of ``messages``, however often it was sent.

    Events are equal if all decoded fields are; NULLs are equal.
    """
    fields = F.to_json(F.struct(*schemas.MESSAGE_FIELDS), {"ignoreNullFields": "false"})
    seconds = F.unix_seconds("pickup_timestamp")
    return (decode_messages(messages).where(F.col("pickup_timestamp").isNotNull())
            .select(F.unhex(F.md5(fields)).alias("event"),
                    F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(WINDOW_SECONDS)))
                    .alias("window_start"), "PULocationID", "tip_amount")
            .dropDuplicates(["event"]))


def count_pickups(pickups: DataFrame) -> DataFrame:
    return pickups.groupBy(*KEY).agg(F.count(F.lit(1)).alias("trips"),
                                     F.sum("tip_amount").alias("tips"))


def run_zone_pickups(stream: DataFrame, table_path: str, checkpoint: str,
                     available_now: bool = False):
    """Keep the table at ``table_path`` current with each micro-batch of ``stream``."""
    use_rocksdb(stream.sparkSession)

    def sink(batch: DataFrame, batch_id: int) -> None:
        add_batch(count_pickups(batch), table_path, batch_id, KEY, sums_by(KEY))

    return start_stream(distinct_pickups(stream).writeStream.foreachBatch(sink), checkpoint,
                        available_now)


def read_zone_pickups(spark: SparkSession, table_path: str, zones: DataFrame) -> DataFrame:
    """The table as it stands, with the borough and name of each zone."""
    none = spark.createDataFrame([], schemas.TRIP_MESSAGES)
    rows = read_keyed(spark, table_path, count_pickups(distinct_pickups(none)).schema, sums_by(KEY))
    named = bounded_broadcast(zones.select(F.col("locationid").alias("_id"), "borough", "zone"))
    return rows.join(named, F.col("PULocationID") == F.col("_id"), "left").select(
        *KEY, "borough", "zone", "trips", "tips")


def stream_zone_pickups(spark: SparkSession, root: str) -> DataFrame:
    """Run the stream over the topic until caught up; return trips and tips per zone and quarter hour.

    A rerun resumes from the checkpoint and counts only what is new.
    """
    source = tables.table_path(root, tables.MESSAGES)
    table = f"{output_root(spark)}/zone_pickups/{run_key(source)}"
    checkpoint = f"{checkpoint_root(spark)}/zone_pickups/{run_key(source, table)}"
    run_zone_pickups(read_trip_stream(spark, source), table, checkpoint,
                     available_now=True).awaitTermination()
    return read_zone_pickups(spark, table, tables.read_zones(spark, root))

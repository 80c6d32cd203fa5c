"""The table of all trips as they now stand, from topics of keyed changes.

A later message of a trip corrects it, withdraws it (no payload) or restores
it.  Messages can arrive in any order: each trip keeps the position of the
message that it was made from, and only a later one replaces it.  Withdrawn
trips stay in the stored table for that reason and are left out on reading.
Messages that name no trip or cannot be read are set aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney import schemas
from hackney.config import checkpoint_root, output_root, run_key, use_utc
from hackney.functions import double_from_text, parse_strict_timestamp
from hackney.functions.scalar import long_from_text
from hackney.sources import tables
from hackney.streaming.decode import is_json_object
from hackney.streaming.jobs import file_stream, start_stream, use_rocksdb, write_batch
from hackney.streaming.keyed_tables import add_batch, newest_by, read_keyed

KEY = ["topic", "message_key"]
TOPICS = ".*-trip-changes"
# What orders the messages of one trip.
POSITION = ["publish_time", "topic_partition", "record_offset"]

ID_FIELDS = ["VendorID", "PULocationID", "DOLocationID", "passenger_count"]
AMOUNT_FIELDS = ["trip_distance", "fare_amount", "tip_amount", "total_amount"]
TIME_FIELDS = ["pickup_datetime", "dropoff_datetime"]
TRIP_FIELDS = ["VendorID", *TIME_FIELDS, "PULocationID", "DOLocationID", "passenger_count",
               *AMOUNT_FIELDS]

newest_change = newest_by(KEY, "position")


def read_change_stream(spark: SparkSession, path: str | None = None,
                       kafka_options: dict | None = None) -> DataFrame:
    """All change topics as one stream, from the earliest offset.

    They come from Kafka if ``kafka_options`` are given, where a message's
    key is a number in text, otherwise from record files at ``path``.
    """
    use_utc(spark)
    if kafka_options is None:
        return file_stream(spark, path, schemas.TRIP_CHANGES)
    raw = (spark.readStream.format("kafka").options(**kafka_options)
           .option("subscribePattern", TOPICS).option("startingOffsets", "earliest").load())
    return raw.select("topic", F.col("partition").alias("topic_partition"),
                      F.col("offset").alias("record_offset"), F.col("timestamp").alias("publish_time"),
                      F.col("key").cast("string").try_cast("long").alias("message_key"),
                      F.col("value").cast("string").alias("payload"))


def is_rejected() -> Column:
    """Whether a message names no trip, or holds something else than a JSON object."""
    return F.col("message_key").isNull() | (F.col("payload").isNotNull() & ~is_json_object())


def decode_changes(messages: DataFrame) -> DataFrame:
    """One row for each accepted message: the trip's fields, or ``withdrawn``.

    Missing, empty and unreadable values are NULL.
    """
    times = [f"{prefix}_{name}" for name in TIME_FIELDS for prefix in ("lpep", "tpep")]
    texts = ", ".join(f"`{name}` string" for name in [*ID_FIELDS, *AMOUNT_FIELDS, *times])
    fields = {name: long_from_text(f"_trip.{name}") for name in ID_FIELDS}
    fields |= {name: double_from_text(f"_trip.{name}") for name in AMOUNT_FIELDS}
    fields |= {name: F.coalesce(parse_strict_timestamp(f"_trip.lpep_{name}"),
                                parse_strict_timestamp(f"_trip.tpep_{name}")) for name in TIME_FIELDS}
    return (messages.where(~is_rejected())
            .withColumn("_trip", F.from_json("payload", texts))
            .select(*KEY, F.struct(*POSITION).alias("position"),
                    F.col("payload").isNull().alias("withdrawn"),
                    *[fields[name].alias(name) for name in TRIP_FIELDS]))


def run_trip_changes(stream: DataFrame, table_path: str, rejects_path: str, checkpoint: str,
                     available_now: bool = False):
    """Keep the table at ``table_path`` current with each micro-batch of ``stream``."""
    use_rocksdb(stream.sparkSession)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        add_batch(newest_change(decode_changes(batch)), table_path, batch_id, KEY, newest_change)
        write_batch(batch.where(is_rejected()), rejects_path, batch_id)
        batch.unpersist()

    return start_stream(stream.writeStream.foreachBatch(sink), checkpoint, available_now)


def read_current_trips(spark: SparkSession, table_path: str) -> DataFrame:
    """The trips that stand, one row for each."""
    columns = decode_changes(spark.createDataFrame([], schemas.TRIP_CHANGES)).schema
    return (read_keyed(spark, table_path, columns, newest_change)
            .where(~F.col("withdrawn")).select(*KEY, *TRIP_FIELDS))


def apply_trip_change_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the stream over all change topics until caught up; return the trips that stand.

    A rerun resumes from the checkpoint.
    """
    source = tables.table_path(root, tables.TRIP_CHANGES)
    base = f"{output_root(spark)}/current_trips/{run_key(source)}"
    checkpoint = f"{checkpoint_root(spark)}/current_trips/{run_key(source, base)}"
    run_trip_changes(read_change_stream(spark, source), f"{base}/trips", f"{base}/rejects",
                     checkpoint, available_now=True).awaitTermination()
    return read_current_trips(spark, f"{base}/trips")

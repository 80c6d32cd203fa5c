"""Streaming jobs over the trip topic, and the batch export that feeds it.

* ``read_trip_stream``   the topic from the earliest offset: Kafka when
  broker options are given, otherwise a folder of Parquet record files
  with the same columns (partition, offset, publish time, payload).
* ``run_landing``        decodes every message and appends the seven
  payload columns to the landing table; payloads that are not JSON
  objects go to a side table.
* ``run_route_sessions`` sessions per route with a 5 s watermark on the
  dropoff time; closed sessions are upserted into a keyed table.
* ``publish_trip_events`` one month of green CSV lines as JSON messages.

Sinks are written in ``foreachBatch`` under a partition named after the
micro-batch id, replaced with dynamic partition overwrite.  A batch that
is replayed after a failure therefore replaces its own output instead of
adding to it, and the checkpoint under ``spark.checkpoint.dir`` restores
offsets and open sessions, so a restarted job ends with the same
content as an uninterrupted one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hackney import schemas
from hackney.config import checkpoint_root, output_root, run_key, use_utc
from hackney.sources import csv_lines, tables
from hackney.sources.sinks import path_exists
from hackney.streaming.decode import decode_columns, decode_messages, with_parsed_payload
from hackney.streaming.keyed_tables import add_batch, newest_by, read_keyed
from hackney.streaming.sessions import (
    GAP_SECONDS,
    ROUTE,
    SESSION_KEY,
    session_aggregate,
    session_events,
)

TRIGGER_INTERVAL = "10 seconds"
LANDING_WATERMARK = "15 seconds"
SESSION_WATERMARK = "5 seconds"
SESSION_GAP = "5 minutes"
TOPIC = "green-trips"


def _file_glob(path: str) -> str:
    """A glob matching exactly ``path``; a stream source needs a pattern
    or a folder, and a table may be stored as a single file."""
    path = path.rstrip("/")
    if os.path.isdir(path) or any(ch in path for ch in "*?["):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_trip_stream(spark: SparkSession, path: str | None = None,
                     kafka_options: dict | None = None, topic: str = TOPIC,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The trip topic as a streaming DataFrame, from the earliest offset."""
    use_utc(spark)
    if kafka_options is not None:
        raw = (spark.readStream.format("kafka").options(**kafka_options)
               .option("subscribe", topic).option("startingOffsets", "earliest").load())
        return raw.select(F.col("partition").alias("topic_partition"),
                          F.col("offset").alias("record_offset"),
                          F.col("timestamp").alias("publish_time"),
                          F.col("key").alias("message_key"),
                          F.col("value").cast("string").alias("payload"))
    return file_stream(spark, path, schemas.TRIP_MESSAGES, max_files_per_trigger)


def file_stream(spark: SparkSession, path: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet record files at ``path`` as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_file_glob(path))


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy("batch_id").parquet(path))


def start_stream(stream_writer, checkpoint: str, available_now: bool):
    w = stream_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=TRIGGER_INTERVAL)
    return w.start()


LANDED_COLUMNS = schemas.MESSAGE_FIELDS


def run_landing(stream: DataFrame, table_path: str, rejects_path: str, checkpoint: str,
                available_now: bool = False):
    """Land decodable messages, times still text; set invalid payloads aside."""
    decoded = (with_parsed_payload(stream)
               .select("topic_partition", "record_offset", "payload", "_ok", *decode_columns())
               .withWatermark("pickup_timestamp", LANDING_WATERMARK))

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Two writes read the same micro-batch: decode it once.
        batch.persist()
        write_batch(batch.where("_ok").select(*LANDED_COLUMNS), table_path, batch_id)
        write_batch(batch.where(~F.col("_ok")).select("topic_partition", "record_offset",
                                                      "payload"), rejects_path, batch_id)
        batch.unpersist()

    return start_stream(decoded.writeStream.foreachBatch(sink), checkpoint, available_now)


def read_landed(spark: SparkSession, table_path: str) -> DataFrame:
    """The landed messages; none if no message could be decoded yet."""
    none = spark.createDataFrame([], schemas.TRIP_MESSAGES)
    landed = with_parsed_payload(none).select(*decode_columns()).select(*LANDED_COLUMNS)
    if not path_exists(spark, table_path):
        return landed
    return spark.read.schema(landed.schema).parquet(table_path).select(*LANDED_COLUMNS)


def land_trip_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the landing stream over the topic until caught up; return the table.

    The checkpoint is keyed by the topic and the landing table together,
    so a rerun against the same table resumes from its checkpoint and
    lands nothing twice, while a new table starts from the earliest
    offset.
    """
    source = tables.table_path(root, tables.MESSAGES)
    base = f"{output_root(spark)}/processed_events/{run_key(source)}"
    checkpoint = f"{checkpoint_root(spark)}/processed_events/{run_key(source, base)}"
    q = run_landing(read_trip_stream(spark, source), f"{base}/events", f"{base}/rejects",
                    checkpoint, available_now=True)
    q.awaitTermination()
    return read_landed(spark, f"{base}/events")


ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def use_rocksdb(spark: SparkSession) -> None:
    """Keep stream state in RocksDB, unless the session names another provider.

    It holds state on local disk with only a cache in memory, so large
    state does not fill the executor heap.  The provider is recorded in the
    checkpoint.
    """
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)


def run_route_sessions(stream: DataFrame, table_path: str, checkpoint: str,
                       available_now: bool = False):
    """Upsert closed route sessions (5 s watermark, 5 minute gap)."""
    use_rocksdb(stream.sparkSession)
    decoded = decode_messages(stream)
    sessions = session_aggregate(session_events(decoded), SESSION_GAP, SESSION_WATERMARK)

    def sink(batch: DataFrame, batch_id: int) -> None:
        add_batch(batch.withColumn("batch", F.lit(batch_id).cast("long")), table_path, batch_id,
                  SESSION_KEY, newest_by(SESSION_KEY))

    return start_stream(sessions.writeStream.outputMode("append").foreachBatch(sink),
                        checkpoint, available_now)


def read_sessions(spark: SparkSession, table_path: str) -> DataFrame:
    """The keyed session table: the latest write of each key wins."""
    none = decode_messages(spark.createDataFrame([], schemas.TRIP_MESSAGES))
    columns = session_aggregate(none, SESSION_GAP, SESSION_WATERMARK).schema
    return read_keyed(spark, table_path, columns.add("batch", "long"),
                      newest_by(SESSION_KEY)).drop("batch")


def open_sessions(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The sessions that the stream of ``checkpoint`` still holds open."""
    state = spark.read.format("statestore").load(checkpoint)
    window = F.col("value.session_window")
    return state.select(window["start"].alias("event_hour"),
                        *[F.col(f"value.{c}").alias(c) for c in ROUTE],
                        (F.unix_seconds(window["end"]) - F.unix_seconds(window["start"]))
                        .alias("session_duration"), F.col("value.count").alias("num_hits"))


def _caught_up_sessions(spark: SparkSession, root: str) -> DataFrame:
    """All sessions of the topic after the stream has read it, closed and open ones."""
    source = tables.table_path(root, tables.MESSAGES)
    table = f"{output_root(spark)}/keyed_route_sessions/{run_key(source)}"
    checkpoint = f"{checkpoint_root(spark)}/route_sessions/{run_key(source, table)}"
    run_route_sessions(read_trip_stream(spark, source), table, checkpoint,
                       available_now=True).awaitTermination()
    closed = read_sessions(spark, table)
    if not path_exists(spark, f"{checkpoint}/state"):
        return closed
    return closed.unionByName(open_sessions(spark, checkpoint))


def route_sessions_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Run the session stream over the topic until caught up; return all sessions.

    Closed sessions are upserted into the keyed table, and a rerun resumes
    from the checkpoint.  Sessions that are still open stay in the stream's
    state, so that later events can extend them; the result adds them as
    they stand there, so every event is in one session at most.
    """
    return _caught_up_sessions(spark, root).select(*SESSION_KEY, "session_duration")


def events_without_session(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """The ``events`` that no session of their route covers."""
    hour = F.lit(3600)
    first, last = F.unix_seconds("event_hour"), F.unix_seconds("event_hour") + F.col(
        "session_duration") - GAP_SECONDS
    # Sessions meet events hour by hour, so a busy route is many small groups.
    covered = sessions.select(*[F.col(c).alias(f"_{c}") for c in ROUTE], first.alias("_first"),
                              last.alias("_last")).withColumn("_hour", F.explode(F.sequence(
                                  F.call_function("div", F.col("_first"), hour),
                                  F.call_function("div", F.col("_last"), hour))))
    at = F.unix_seconds("dropoff_timestamp")
    return events.join(covered, [
        *[F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ROUTE],
        F.call_function("div", at, hour) == F.col("_hour"),
        at.between(F.col("_first"), F.col("_last"))], "left_anti")


def route_sessions_late_drops(spark: SparkSession, root: str) -> DataFrame:
    """Trip events that the session stream dropped, as they came after their session had closed.

    The stream itself decides what is late: an event counts as dropped if
    it is in none of the sessions that the stream has closed or holds open.
    """
    events = session_events(decode_messages(
        tables.read_trip_messages(spark, root), keep=("topic_partition", "record_offset", "publish_time")))
    return events_without_session(events, _caught_up_sessions(spark, root)).select(
        "topic_partition", "record_offset", "publish_time", *ROUTE, "dropoff_timestamp")


# --- export to the topic -----------------------------------------------

def trip_messages_from_lines(lines: DataFrame, month: str = "2019-10") -> DataFrame:
    """JSON messages of the seven trip fields for one month of green files.

    Fields bind by the header's names; every value is the field's text,
    an empty field the empty string.  Fields a header lacks are left out.
    """
    month_lines = csv_lines.file_lines(
        lines.where(csv_lines.base_name("file_name").startswith(f"green_tripdata_{month}")))
    text = csv_lines.parse_by_header(month_lines, schemas.MESSAGE_FIELDS, keep=(),
                                     header="_names")
    fields = [F.when(F.array_contains("_names", n), F.coalesce(F.col(n), F.lit(""))).alias(n)
              for n in schemas.MESSAGE_FIELDS]
    return text.select(F.to_json(F.struct(*fields)).alias("value"))


def write_topic(messages: DataFrame, topic: str = TOPIC, kafka_options: dict | None = None,
                path: str | None = None) -> None:
    """Send messages (unkeyed) to the topic; returns once all are written."""
    if kafka_options is not None:
        (messages.select("value").write.format("kafka").options(**kafka_options)
         .option("topic", topic).save())
        return
    messages.select("value").write.mode("append").text(path)


def publish_trip_events(spark: SparkSession, root: str, month: str = "2019-10",
                        kafka_options: dict | None = None) -> DataFrame:
    """Export one month of green CSV lines to the trip topic as JSON."""
    messages = trip_messages_from_lines(tables.read_csv_lines(spark, root), month)
    if kafka_options is None:
        path = f"{output_root(spark)}/topics/{TOPIC}/{run_key(root, month)}"
        messages.select("value").write.mode("overwrite").text(path)
        return spark.read.text(path).select("value")
    write_topic(messages, TOPIC, kafka_options)
    return messages

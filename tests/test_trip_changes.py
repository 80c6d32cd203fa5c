"""Trips kept current from change topics.  All messages here are made up for the test."""

import datetime as dt
import os

from hackney import schemas
from hackney.streaming import streaming_sql, trip_changes
from tests.conftest import data_dir
from tests.oracle import assert_same_rows


def _message(offset, second, key, payload, topic="green-trip-changes", partition=0):
    at = dt.datetime(2019, 5, 1, 12, 0, second, tzinfo=dt.timezone.utc)
    return topic, partition, offset, at, key, payload


def _trip(fare, **others):
    fields = {"VendorID": "2", "lpep_pickup_datetime": "2019-05-01 11:00:00", "fare_amount": fare}
    return str(fields | others).replace("'", '"')


class Topic:
    """Record files to which messages are added, and the job that follows them."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder

    def send(self, *messages):
        self.spark.createDataFrame(messages, schemas.TRIP_CHANGES).coalesce(1).write.mode(
            "append").parquet(f"{self.folder}/topic")

    def trips(self):
        stream = trip_changes.read_change_stream(self.spark, f"{self.folder}/topic")
        trip_changes.run_trip_changes(stream, f"{self.folder}/trips", f"{self.folder}/rejects",
                                      f"{self.folder}/checkpoint", available_now=True).awaitTermination()
        rows = trip_changes.read_current_trips(self.spark, f"{self.folder}/trips").collect()
        assert len({(r.topic, r.message_key) for r in rows}) == len(rows)
        return {(r.topic[0], r.message_key): r.fare_amount for r in rows}


def test_later_messages_win_in_whatever_order_they_arrive(spark, scratch_dir):
    topic = Topic(spark, scratch_dir)
    topic.send(_message(0, 10, 1, _trip("5")), _message(1, 10, 1, _trip("6")),
               _message(2, 10, 2, _trip("7")), _message(3, 20, 3, None),
               _message(0, 10, 1, _trip("9"), topic="yellow-trip-changes"))
    assert topic.trips() == {("g", 1): 6, ("g", 2): 7, ("y", 1): 9}
    # Trip 3 was withdrawn after this message was published; trip 2 goes now.
    topic.send(_message(4, 15, 3, _trip("8")), _message(5, 30, 2, None), _message(6, 30, 1, _trip("")))
    assert topic.trips() == {("g", 1): None, ("y", 1): 9}
    topic.send(_message(7, 40, 3, _trip("4")), _message(8, 40, 3, _trip("4")))
    assert topic.trips() == {("g", 1): None, ("g", 3): 4, ("y", 1): 9}
    assert topic.trips() == {("g", 1): None, ("g", 3): 4, ("y", 1): 9}


def test_messages_that_cannot_be_applied_are_set_aside(spark, scratch_dir):
    topic = Topic(spark, scratch_dir)
    topic.send(_message(0, 1, 1, _trip("5")), _message(1, 2, 1, "[1]"), _message(2, 3, 1, "{broken"),
               _message(3, 4, 1, ""), _message(4, 5, None, _trip("6")), _message(5, 6, None, None))
    assert topic.trips() == {("g", 1): 5}
    rejects = spark.read.parquet(f"{scratch_dir}/rejects")
    assert sorted(r.record_offset for r in rejects.collect()) == [1, 2, 3, 4, 5]


def test_given_topics_equal_the_reference(spark):
    for tables in ("sf0.01", "odd"):
        root = os.path.join(data_dir(), tables)
        if os.path.isdir(root):
            assert_same_rows(trip_changes.apply_trip_change_stream(spark, root),
                             streaming_sql.APPLY_TRIP_CHANGE_STREAM_SQL, root)

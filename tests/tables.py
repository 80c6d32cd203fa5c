"""Build small raw tables in a scratch folder for edge-case tests.

Every trip row written here is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import shutil

from hackney import schemas

UTC = dt.timezone.utc


def ns(text: str) -> int:
    """Epoch nanoseconds of a UTC ``yyyy-MM-dd HH:mm:ss`` text."""
    t = dt.datetime.fromisoformat(text).replace(tzinfo=UTC)
    return int(t.timestamp()) * 1_000_000_000


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def _rows(schema, rows):
    def value(field, v):
        if v is not None and field.dataType.typeName() == "double":
            return float(v)
        return v
    return [tuple(value(f, r.get(f.name)) for f in schema.fields) for r in rows]


def write_table(spark, root: str, name: str, schema, rows) -> None:
    spark.createDataFrame(_rows(schema, rows), schema).coalesce(1) \
        .write.mode("overwrite").parquet(os.path.join(root, f"{name}.parquet"))


def make_root(spark, base: str, data_dir: str, green=(), yellow=(), fhv=(),
              messages=None, csv_lines=None) -> str:
    """A table folder holding the given rows and the real zone lookup."""
    root = os.path.join(base, "tables")
    os.makedirs(root, exist_ok=True)
    shutil.copy(os.path.join(data_dir, "sf0.001", "taxi_zones.parquet"),
                os.path.join(root, "taxi_zones.parquet"))
    write_table(spark, root, "green_trips", schemas.GREEN_RAW, list(green))
    write_table(spark, root, "yellow_trips", schemas.YELLOW_RAW, list(yellow))
    write_table(spark, root, "fhv_trips", schemas.FHV_RAW, list(fhv))
    if messages is not None:
        write_table(spark, root, "trip_messages", schemas.TRIP_MESSAGES, messages)
    if csv_lines is not None:
        spark.createDataFrame(csv_lines, "file_name string, line_number long, line string") \
            .coalesce(1).write.mode("overwrite").parquet(os.path.join(root, "trip_csv_lines.parquet"))
    return root


def green(vendor=2, pickup="2020-04-10 10:00:00", dropoff="2020-04-10 10:20:00", pu=74, do=75,
          payment=2, fare=10.0, distance=2.0, total=12.0, tip=0.0, **extra) -> dict:
    row = dict(VendorID=vendor, lpep_pickup_datetime=ns(pickup) if isinstance(pickup, str) else pickup,
               lpep_dropoff_datetime=ns(dropoff) if isinstance(dropoff, str) else dropoff,
               PULocationID=pu, DOLocationID=do, payment_type=payment, fare_amount=fare,
               trip_distance=distance, total_amount=total, tip_amount=tip, trip_type=1)
    row.update(extra)
    return row


def yellow(vendor=1, pickup="2020-04-10 10:00:00", dropoff="2020-04-10 10:20:00", pu=74, do=75,
           payment=2, fare=10.0, distance=2.0, total=12.0, **extra) -> dict:
    row = dict(VendorID=vendor, tpep_pickup_datetime=ts(pickup), tpep_dropoff_datetime=ts(dropoff),
               PULocationID=pu, DOLocationID=do, payment_type=payment, fare_amount=fare,
               trip_distance=distance, total_amount=total)
    row.update(extra)
    return row


def fhv(base="B00001", pickup="2019-11-05 08:00:00", dropoff="2019-11-05 08:10:00", pu=1, do=74,
        **extra) -> dict:
    row = dict(dispatching_base_num=base, pickup_datetime=ns(pickup),
               dropOff_datetime=ns(dropoff) if dropoff else None, PUlocationID=pu, DOlocationID=do)
    row.update(extra)
    return row

"""Odd bodies, tables stored as folders, late landings and few files per day."""

import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from flightlens import schema
from flightlens.sources import storage

REPORT = '{"icao":"abc","flight":"KLM1","lat":51.98,"lon":5.9,"alt_baro":1000,"gs":200}'


def snapshots(spark, bodies):
    rows = [(1740960000 + i, datetime(2025, 3, 3) + timedelta(days=i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schema.FEED_SNAPSHOTS)


def test_files_per_day_do_not_grow_with_tasks(spark, data_root, scratch):
    rows = spark.read.parquet(f"{data_root}/sf0.001/positions.parquet").repartition(32)
    storage.append_positions(rows, f"{scratch}/stored")
    assert all(sum(f.endswith(".parquet") for f in os.listdir(f"{scratch}/stored/{day}")) == 1
               for day in os.listdir(f"{scratch}/stored") if day.startswith("day="))


def test_merge_skips_an_id_stored_under_another_day(spark, scratch):
    row = lambda i, ts: spark.createDataFrame([(i, "a", "K", ts, 51.9, 5.8, None, None)], schema.POSITIONS)
    storage.append_positions(row(1, 1740960000), f"{scratch}/t")
    assert storage.merge_positions(spark, row(1, 1741960000).union(row(2, 1741960000)), f"{scratch}/t").count() == 1
    assert spark.read.parquet(f"{scratch}/t").agg(F.sum("id")).first()[0] == 3

"""Streaming jobs: restarts repeat and skip nothing; results match batch brute force."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hackney.plans.jobs import read_staged
from hackney.plans.inputs import staged_trips, table
from hackney.streaming.files import stage_landing
from tests.conftest import data_dir


def test_file_stream_restart_equals_batch_staging(spark, scratch):
    root = data_dir("sf0.001")
    src = spark.read.parquet(f"{root}/trip_records.parquet")
    months = sorted(r[0] for r in src.select("month").distinct().collect())
    landing, staged, ck = f"{scratch}/landing", f"{scratch}/staged", f"{scratch}/ck"
    for m in months[:4]:
        src.where(F.col("month") == m).coalesce(1).write.parquet(f"{landing}/m={m}")
    stage_landing(spark, landing, staged, ck)
    for m in months[4:]:
        src.where(F.col("month") == m).coalesce(1).write.parquet(f"{landing}/m={m}")
    stage_landing(spark, landing, staged, ck)
    stage_landing(spark, landing, staged, ck)
    got = read_staged(spark, staged)
    want = staged_trips(spark, root)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def _received(day, hour=0, minute=0, micros=0):
    return dt.datetime(2009, 12, day, hour, minute, 0, micros)

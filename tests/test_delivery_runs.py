"""Runs keyed by delivery and single months: redelivery, rejected and failing files, file counts."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from hackney.plans import delivery_runs, jobs
from hackney.plans.inputs import  raw_trips, raw_trips_v2, table
from hackney.plans.staging import stage
from hackney.presets import LAYOUT_V1, LAYOUT_V2, MONTH
from hackney.sources.contracts import SchemaMismatchError
from hackney.sources.tables import write_months
from tests.conftest import data_dir

LOG = ("delivery_id bigint, layout string, month string, source_uri string, delivered_at timestamp, "
       "n_bytes bigint, checksum string, status string")


def _log(spark, *rows):
    """A made-up delivery log; each row is (delivery_id, layout, month)."""
    return spark.createDataFrame(
        [(i, layout, month, "", dt.datetime(2011, 1, 1) + dt.timedelta(days=i), 1, "", "ok")
         for i, layout, month in rows], LOG)


def _rows(df):
    return sorted(str(tuple(r)) for r in df.collect())


@pytest.fixture
def sources(spark):
    root = data_dir("sf0.001")
    return {LAYOUT_V1: raw_trips(spark, root), LAYOUT_V2: raw_trips_v2(spark, root)}


def _delivered(spark, work, layout, month):
    found = delivery_runs.delivered_summaries(spark, work)
    return _rows(found.where((F.col("layout") == layout) & (F.col(MONTH) == month)).drop("layout"))


def test_rejected_or_stopped_deliveries_keep_earlier_results(spark, scratch, sources, monkeypatch):
    log = _log(spark, (1, LAYOUT_V1, "2009-01"), (2, LAYOUT_V2, "2010-01"))
    delivery_runs.run_deliveries(spark, log, sources, scratch)
    before = _rows(delivery_runs.delivered_summaries(spark, scratch))
    again = _log(spark, (5, LAYOUT_V1, "2009-01"), (6, LAYOUT_V2, "2010-01"))
    bad = dict(sources)
    bad[LAYOUT_V2] = sources[LAYOUT_V2].withColumnRenamed("vendor_id", "Vendor_ID").drop("surcharge")

    def stopped(*_):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch:
        patch.setattr(delivery_runs, "process", stopped)
        failed = delivery_runs.run_deliveries(spark, again, bad, scratch)
    assert set(failed) == {(LAYOUT_V1, "2009-01"), (LAYOUT_V2, "2010-01")}
    error = failed[LAYOUT_V2, "2010-01"]
    assert isinstance(error, SchemaMismatchError)
    assert {(d.column_name, d.kind) for d in error.differences} >= {
        ("vendor_id", "case"), ("surcharge", "missing")}
    assert _rows(delivery_runs.delivered_summaries(spark, scratch)) == before
    assert delivery_runs.run_deliveries(spark, again, sources, scratch) == {}
    assert _rows(delivery_runs.delivered_summaries(spark, scratch)) == before


def test_one_month_runs_alone(spark, scratch, sources):
    source = sources[LAYOUT_V1]
    other = _rows(jobs.run_month(spark, source, scratch, "2009-02"))
    first = _rows(jobs.run_month(spark, source, scratch, "2009-01"))
    assert _rows(jobs.run_month(spark, source, scratch, "2009-01")) == first
    for month, rows, error in (("2009-1", source, ValueError), ("2031-01", source, ValueError),
                               ("2009-01", source.drop("Fare_Amt"), SchemaMismatchError)):
        with pytest.raises(error):
            jobs.run_month(spark, rows, scratch, month)
    stored = jobs.read_summary(spark, jobs.Zones(scratch).summary)
    assert _rows(stored) == sorted(first + other)


def test_files_follow_the_size_of_months_not_the_shuffle_partitions(spark, scratch, sources):
    counts, before = [], spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in ("40", "400"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            write_months(stage(sources[LAYOUT_V1]), f"{scratch}/{partitions}")
            counts.append(len(glob.glob(f"{scratch}/{partitions}/month=*/*.parquet")))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert counts == [12, 12]

"""Approximate statistics stay within their stated tolerances of exact brute-force answers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from hackney.functions import day_part
from hackney.plans import analytics
from hackney.plans.inputs import staged_trips
from tests.conftest import data_dir

ROOT = "sf0.01"


def _within_rank(values: np.ndarray, got: float, q: float, slack: float = 0.01) -> bool:
    """``got`` is a value of the group whose ascending rank lies within slack*n of q*n."""
    v = np.sort(values)
    n = len(v)
    lo = np.searchsorted(v, got, side="left") + 1
    hi = np.searchsorted(v, got, side="right")
    return got in v and lo - slack * n <= q * n + 1 and hi + slack * n >= q * n - 1


def test_fare_quantiles(spark):
    root = data_dir(ROOT)
    got = {r.time_bin: r for r in analytics.approx_fare_quantiles(spark, root).collect()}
    pdf = (staged_trips(spark, root).where(F.col("fare_amt").isNotNull() & ~F.isnan("fare_amt"))
           .select(day_part("trip_pickup_datetime").alias("b"), "fare_amt").toPandas())
    for b, g in pdf.groupby("b"):
        r = got[b]
        assert r.n == len(g)
        assert _within_rank(g.fare_amt.to_numpy(), r.fare_p50, 0.5)
        assert _within_rank(g.fare_amt.to_numpy(), r.fare_p90, 0.9)


def test_duration_percentiles(spark):
    root = data_dir(ROOT)
    got = {r.month: r for r in analytics.approx_duration_percentiles(spark, root).collect()}
    pdf = (staged_trips(spark, root).where(F.col("trip_duration").isNotNull())
           .select("month", "trip_duration").toPandas())
    for m, g in pdf.groupby("month"):
        r = got[m]
        assert r.n == len(g)
        assert _within_rank(g.trip_duration.to_numpy(), r.p50_minutes, 0.5)
        assert _within_rank(g.trip_duration.to_numpy(), r.p95_minutes, 0.95)


def test_distinct_cells_within_five_percent(spark):
    root = data_dir(ROOT)
    got = {r.pickup_date: r for r in analytics.approx_distinct_pickup_cells(spark, root).collect()}
    exact = (staged_trips(spark, root).where(F.col("trip_pickup_datetime").isNotNull())
             .groupBy(F.to_date("trip_pickup_datetime").alias("d"))
             .agg(F.count(F.lit(1)).alias("n"),
                  F.countDistinct(F.floor(F.col("start_lon") * 100),
                                  F.floor(F.col("start_lat") * 100)).alias("k")).collect())
    assert len(exact) == len(got)
    for r in exact:
        g = got[r.d]
        assert g.trips == r.n
        assert abs(g.distinct_cells - r.k) <= 0.05 * r.k


def test_heavy_cells(spark):
    root = data_dir(ROOT)
    staged = staged_trips(spark, root)
    total = staged.count()
    exact = {(r.x, r.y): r.n for r in staged.groupBy(
        F.floor(F.col("start_lon") * 100).alias("x"), F.floor(F.col("start_lat") * 100).alias("y"))
        .agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {(r.cell_lon, r.cell_lat): r.trips
           for r in analytics.approx_heavy_pickup_cells(spark, root).collect()}
    for cell, n in exact.items():
        if n >= 0.01 * total:
            assert cell in got
    for cell, n in got.items():
        assert exact[cell] >= 0.005 * total
        assert abs(n - exact[cell]) <= 0.001 * total
    stand = (int(np.floor(-73.78125 * 100)), int(np.floor(40.64455 * 100)))
    assert stand in got

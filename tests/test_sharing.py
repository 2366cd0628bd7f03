"""Shareable rides against a comparison of all pairs; all rides are made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from hackney.plans.quotes import KNOWN, fit_quotes, quote
from hackney.plans.sharing import RIDE, Rides, best_partners, rides_of

START = dt.datetime(2009, 5, 1, 23, 40)


def km(lon1, lat1, lon2, lat2):
    p, q = math.radians(lat1), math.radians(lat2)
    a = (math.sin((q - p) / 2) ** 2
         + math.cos(p) * math.cos(q) * math.sin(math.radians(lon2 - lon1) / 2) ** 2)
    return 2 * 6371.0 * math.atan2(math.sqrt(min(a, 1)), math.sqrt(max(0, 1 - a)))


def test_best_partners_match_all_pairs(spark):
    rng = random.Random(6)
    places = [(-73.78125, 40.64455), (-73.98, 40.75), (180.0, 10.0), (-180.0, 10.004), (50.0, 90.0),
              (-120.0, 89.995), (12.0, -90.0)]

    def near(place):
        return (place[0] + rng.choice([0, 0, rng.uniform(-0.01, 0.01)]),
                max(-90.0, min(90.0, place[1] + rng.choice([0, rng.uniform(-0.01, 0.01)]))))

    rides = [(START + dt.timedelta(seconds=rng.randrange(0, 5400, 30)), *near(rng.choice(places)),
              *near(rng.choice(places))) for _ in range(500)]
    rides += rides[:30] + [(None, *rides[0][1:]), (START, 0.0, 0.0, 1.0, 1.0), (START, 1.0, 1.0, 0.0, -0.0)]
    table = spark.createDataFrame(rides, ", ".join(
        f"{c} {'timestamp' if i == 0 else 'double'}" for i, c in enumerate(RIDE))).repartition(3)
    known = sorted(set(rides[:500]))
    expected = {}
    for a in known:
        gaps = []
        for b in known:
            starts, ends = km(*a[1:3], *b[1:3]), km(*a[3:], *b[3:])
            if a != b and abs(a[0] - b[0]) <= dt.timedelta(minutes=10) and starts <= 1 and ends <= 1:
                gaps.append((starts + ends, b))
        if gaps:
            expected[a] = min(gaps)[0]
    found = {tuple(r)[:5]: tuple(r)[5:] for r in best_partners(rides_of(table)).collect()}
    assert len(expected) > 100 and found.keys() == expected.keys()
    for ride, (*partner, gap) in found.items():
        assert abs(gap - expected[ride]) < 1e-6
        assert abs(km(*ride[1:3], *partner[1:3]) + km(*ride[3:], *partner[3:]) - gap) < 1e-6


def test_dense_rides_find_each_nearest_partner_once():
    rng = np.random.default_rng(3)
    second = np.sort(rng.choice(3600, 3000, replace=False))
    places = rng.uniform(0, 0.05, (4, 3000)) + np.array([[-74.0], [40.7], [-74.0], [40.7]])
    table = pa.table([pa.array(second * 1_000_000, pa.timestamp("us")), *places], RIDE)
    rides = Rides(table, 10, 1.0)
    a, b, gap = map(np.concatenate, zip(*rides.pairs(np.arange(3000), 1.0)))
    best = gap <= rides.best[a]
    pairs = list(zip(a[best].tolist(), b[best].tolist()))
    assert len(pairs) == len(set(pairs)) > 1000
    lon, lat, lon2, lat2 = rides.values
    for ride in range(0, 3000, 100):
        gaps = [(s + e, i) for i in range(3000) if i != ride and abs(rides.second[i] - rides.second[ride]) <= 600
                and (s := km(lon[ride], lat[ride], lon[i], lat[i])) <= 1
                and (e := km(lon2[ride], lat2[ride], lon2[i], lat2[i])) <= 1]
        assert [j for i, j in pairs if i == ride] == [i for _, i in sorted(gaps)[:1]]


def test_quotes_use_only_what_is_known_before_the_ride(spark):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        lon = -74 + rng.random() / 10
        rows.append((START if i % 9 else None, i % 4 or None, -74.0, 40.7, lon if i % 50 else 0.0,
                     40.7 if i % 50 else 0.0, 3 + 100 * (lon + 74), rng.random()))
    trips = spark.createDataFrame(rows, "trip_pickup_datetime timestamp, passenger_count int, start_lon "
                                  "double, start_lat double, end_lon double, end_lat double, fare_amt double, "
                                  "tip_amt double")
    model = fit_quotes(trips)
    first = quote(trips, model)
    other = quote(trips.withColumns({"fare_amt": F.lit(None).cast("double"), "tip_amt": F.lit(9.0)}), model)
    assert first.columns == [*trips.columns, "quoted_fare"]
    assert sorted(map(str, first.select(*KNOWN, "quoted_fare").collect())) == sorted(
        map(str, other.select(*KNOWN, "quoted_fare").collect()))
    errors = first.where("end_lon != 0").agg(F.avg(F.abs(F.col("quoted_fare") - F.col("fare_amt"))),
                                             F.count_if(F.col("quoted_fare").isNull())).first()
    assert errors[0] < 0.5 and errors[1] == 0

"""Physical plans keep the properties the engine relies on at scale."""

from __future__ import annotations

from hackney.plans import analytics, fleet, zones
from hackney.plans.inputs import staged_trips
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bounds_filter_reaches_the_scan(spark):
    plan = _plan(staged_trips(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(Start_Lon)" in plan
    assert plan.count("Exchange") == 1


def test_top_k_is_limited_before_the_shuffle(spark):
    plan = _plan(analytics.longest_trips_per_day(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "BroadcastHashJoin" in plan


def test_zone_lookup_is_a_broadcast_equi_join(spark):
    plan = _plan(zones.trip_zones(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_days_are_related_in_one_scan(spark):
    for query in (analytics.rolling_7day_trips, analytics.day_over_day_change):
        assert _plan(query(spark, data_dir("sf0.01"))).count("FileScan parquet") == 1


def test_trips_under_way_across_midnight(spark):
    # Trips made up for the test: one over two midnights, one that begins as another ends, three left out.
    rows = [("2009-12-01 23:00:00", "2009-12-03 01:00:00"), ("2009-12-02 10:00:00", "2009-12-02 11:00:00"),
            ("2009-12-02 11:00:00", "2009-12-02 12:00:00"), ("2009-12-02 10:00:00", "2009-12-02 10:00:00"),
            (None, "2009-12-02 10:00:00"), ("2009-12-03 10:00:00", None)]
    trips = spark.createDataFrame(rows, "b string, e string").selectExpr(
        "cast(b as timestamp) trip_pickup_datetime", "cast(e as timestamp) trip_dropoff_datetime")
    found = fleet.fleet_use(trips).selectExpr("string(date)", "peak_trips", "string(peak_at)", "occupied_hours")
    assert sorted(map(tuple, found.collect())) == [
        ("2009-12-01", 1, "2009-12-01 23:00:00", 1.0), ("2009-12-02", 2, "2009-12-02 10:00:00", 26.0),
        ("2009-12-03", 1, "2009-12-03 00:00:00", 1.0)]
